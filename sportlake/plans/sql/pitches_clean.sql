-- Landed pitches with NaN in double columns as null.
SELECT * REPLACE (
  CASE WHEN isnan(release_speed) THEN NULL ELSE release_speed END AS release_speed,
  CASE WHEN isnan(plate_x) THEN NULL ELSE plate_x END AS plate_x,
  CASE WHEN isnan(plate_z) THEN NULL ELSE plate_z END AS plate_z,
  CASE WHEN isnan(launch_speed) THEN NULL ELSE launch_speed END AS launch_speed,
  CASE WHEN isnan(launch_angle) THEN NULL ELSE launch_angle END AS launch_angle,
  CASE WHEN isnan(estimated_ba_using_speedangle) THEN NULL ELSE estimated_ba_using_speedangle END AS estimated_ba_using_speedangle,
  CASE WHEN isnan(release_spin_rate) THEN NULL ELSE release_spin_rate END AS release_spin_rate,
  CASE WHEN isnan(release_extension) THEN NULL ELSE release_extension END AS release_extension,
  CASE WHEN isnan(release_pos_x) THEN NULL ELSE release_pos_x END AS release_pos_x,
  CASE WHEN isnan(release_pos_z) THEN NULL ELSE release_pos_z END AS release_pos_z,
  CASE WHEN isnan(pfx_x) THEN NULL ELSE pfx_x END AS pfx_x,
  CASE WHEN isnan(pfx_z) THEN NULL ELSE pfx_z END AS pfx_z,
  CASE WHEN isnan(vy0) THEN NULL ELSE vy0 END AS vy0,
  CASE WHEN isnan(spin_axis) THEN NULL ELSE spin_axis END AS spin_axis,
  CASE WHEN isnan(sz_top) THEN NULL ELSE sz_top END AS sz_top,
  CASE WHEN isnan(sz_bot) THEN NULL ELSE sz_bot END AS sz_bot,
  CASE WHEN isnan(hc_x) THEN NULL ELSE hc_x END AS hc_x,
  CASE WHEN isnan(hc_y) THEN NULL ELSE hc_y END AS hc_y,
  CASE WHEN isnan(hit_distance_sc) THEN NULL ELSE hit_distance_sc END AS hit_distance_sc,
  CASE WHEN isnan(bat_speed) THEN NULL ELSE bat_speed END AS bat_speed,
  CASE WHEN isnan(delta_run_exp) THEN NULL ELSE delta_run_exp END AS delta_run_exp)
FROM pitches
