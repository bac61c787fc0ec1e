SELECT ${core_fact}, batting_team AS team, events AS event FROM refreshed_pitches
