seasons,
COLUMNS(* EXCLUDE (who, seasons, source_system)) AS 'career_\0',
dense_rank() OVER (ORDER BY hits DESC) AS career_hits_rank,
source_system
