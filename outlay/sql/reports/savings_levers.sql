-- Gross gap and base savings of the three main levers, without a materiality floor.
SELECT
    lever,
    double(round(gap)) AS gross_gap,
    round(:base_capture * double(gap)) AS modeled_base
FROM lever_gaps
