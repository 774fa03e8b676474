SELECT * FROM (
    VALUES (1, TIMESTAMPTZ '2025-01-19 19:00:00+00'), (2, TIMESTAMPTZ '2025-02-02 19:00:00+00'), (3, 'infinity')
) runs(run_no, cutoff)
