SELECT line_id, name_clean, year, mvp_5yr, ss_5yr, gg_5yr, as_5yr FROM award_history
