count(DISTINCT game_pk || '-' || at_bat_number)
