release_speed, release_spin_rate, release_pos_x, release_pos_z, pfx_x, pfx_z, plate_x, plate_z, vx0, vy0, vz0,
ax, ay, az, sz_top, sz_bot, effective_speed, launch_speed, launch_angle, hit_distance_sc, hc_x, hc_y
