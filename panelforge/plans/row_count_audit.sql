SELECT * FROM (VALUES
    ('batting_loaded', (SELECT count(*) FROM batting_loaded), NULL),
    ('advanced_loaded', (SELECT count(*) FROM advanced_loaded), NULL),
    ('salary_loaded', (SELECT count(*) FROM pay_loaded), NULL),
    ('salary_quarantined', (SELECT count(*) FROM pay_bad), NULL),
    ('joined', (SELECT count(*) FROM joined_lines), NULL),
    ('panel_unfloored', (SELECT count(*) FROM panel_unfloored),
        (SELECT count(*) FROM joined_lines) - (SELECT count(*) FROM panel_unfloored)),
    ('panel_temporal', (SELECT count(*) FROM panel_temporal),
        (SELECT count(*) FROM panel_unfloored) - (SELECT count(*) FROM panel_temporal)),
    ('panel_holdout', (SELECT count(*) FROM panel_holdout),
        (SELECT count(*) FROM panel_unfloored) - (SELECT count(*) FROM panel_holdout))
) t(stage, rows, removed)
