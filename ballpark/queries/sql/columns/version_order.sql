fetched_at DESC, game_date DESC, season DESC, month DESC, inning DESC, outs_when_up DESC, balls DESC, strikes DESC,
batter DESC, pitcher DESC, player_name DESC, stand DESC, batting_team DESC, pitch_type DESC, events DESC,
bb_type DESC, zone DESC, release_speed DESC, release_spin_rate DESC, release_pos_x DESC, release_pos_z DESC,
pfx_x DESC, pfx_z DESC, plate_x DESC, plate_z DESC, vx0 DESC, vy0 DESC, vz0 DESC, ax DESC, ay DESC, az DESC,
sz_top DESC, sz_bot DESC, effective_speed DESC, launch_speed DESC, launch_angle DESC, hit_distance_sc DESC,
hc_x DESC, hc_y DESC
