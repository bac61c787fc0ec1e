game_date DESC NULLS FIRST, season DESC NULLS FIRST, month DESC NULLS FIRST, game_pk DESC NULLS FIRST,
at_bat_number DESC NULLS FIRST, pitch_number DESC NULLS FIRST, player_name DESC NULLS FIRST, stand DESC NULLS FIRST
