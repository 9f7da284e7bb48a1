WITH cells AS (${chosen_cells}),
factors AS (
    SELECT
        mission,
        target,
        CASE
            WHEN max(number) <= 1 AND median(number) <= 0.2 THEN 1e6
            WHEN max(number) <= 100 AND median(number) <= 10 THEN 1e4
        END AS factor
    FROM cells
    WHERE target = 'depth_ppm' AND isfinite(number)
    GROUP BY mission, target
),
measurements AS (
    SELECT *
    FROM (
        SELECT mission, row_no, target, number * coalesce(factor, 1) AS number
        FROM cells LEFT JOIN factors USING (mission, target)
    )
    PIVOT (
        max(number) FOR target IN (
            period_d, dur_h, depth_ppm, impact, ror, prad_re, a_au, a_over_rstar, insol_earth,
            teq_k, teff_k, logg_cgs, radius_rsun, mass_msun, feh_dex, mes, snr,
            fpflag_nt, fpflag_ss, fpflag_co, fpflag_ec, epoch_bjd_raw
        )
    )
)
SELECT
    * EXCLUDE row_no,
    epoch_bjd_raw + if(mission = 'KEPLER', 2454833, 0) AS epoch_bjd
FROM (${catalog_verdicts})
JOIN measurements USING (mission, row_no)
WHERE label IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY mission, object_id)
