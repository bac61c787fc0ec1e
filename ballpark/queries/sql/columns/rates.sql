if(at_bats > 0, hits / at_bats, 0) AS avg,
if(at_bats + walks > 0, (hits + walks) / (at_bats + walks), 0) AS obp,
if(at_bats > 0, (singles + 2 * doubles + 3 * triples + 4 * home_runs) / at_bats, 0) AS slg,
obp + slg AS ops,
if(plate_appearances > 0, walks / plate_appearances, 0) AS bb_rate,
if(plate_appearances > 0, strikeouts / plate_appearances, 0) AS k_rate,
if(walks > 0, strikeouts / walks, 0) AS k_bb_ratio,
slg - avg AS iso,
if(hits > 0, (doubles + triples + home_runs) / hits, 0) AS xbh_rate,
if(plate_appearances > 0, home_runs / plate_appearances, 0) AS hr_rate,
bb_rate - k_rate AS bb_minus_k_rate,
if(at_bats - strikeouts - home_runs + sac_flies > 0,
   (hits - home_runs) / (at_bats - strikeouts - home_runs + sac_flies), 0) AS babip,
least(greatest(1 - k_rate, 0), 1) AS contact_rate,
if(at_bats + walks > 0,
   (hits + walks)::DOUBLE * (singles + 2 * doubles + 3 * triples + 4 * home_runs) / (at_bats + walks),
   0) AS runs_created
