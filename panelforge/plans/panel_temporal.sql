SELECT * FROM panel_temporal
