"""Reference SQL, for DuckDB, stating what each job returns.

Each constant is one query over views named like the plant's tables (sensor_readings,
export_lines, lab_results, feature_catalog, sensor_bounds, range_rules, skip_list). The
tests run them with DuckDB and compare with the Spark jobs. They are written for
clarity, not speed: dense grids come from generate_series and fills from window
functions over whole series. Steps match the jobs' defaults: native 20 s buckets for
bucket means, an hourly grid for jobs built on dense grids.
"""

from __future__ import annotations

NATIVE_STEP = 20
GRID_STEP = 3600
WINDOW_ROWS = 7 * 24 * 3600 // GRID_STEP

# ------------------------------------------------------------------ shared pieces

_NAN = "CASE WHEN isnan(value) THEN NULL ELSE value END"

_CLEAN_LINES = r"""
lines AS (
    SELECT file_name, line_no, line,
           trim(regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', ''), ' ') AS clean
    FROM export_lines
    WHERE strpos(file_name, '_') > 0
),
split AS (
    SELECT file_name, line_no, line,
           list_transform(string_split(clean, ','), lambda x: trim(x, ' ')) AS f
    FROM lines
    WHERE clean <> ''
),
data AS (
    SELECT *, f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4 FROM split WHERE f[1] <> 'row_number'
)"""

_INTEGER = "'[+-]?[0-9]+'"
_DATE = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_PARSED_DATE = f"CASE WHEN regexp_full_match(f2, {_DATE}) THEN TRY_CAST(f2 AS TIMESTAMP) END"


def _resampled(step: int, source: str = "sensor_readings") -> str:
    return f"""
point_bounds AS (
    SELECT name AS point, min("min") AS lo, max("max") AS hi FROM sensor_bounds GROUP BY name
),
kept AS (
    SELECT point, date, {_NAN} AS v
    FROM {source}
    WHERE date BETWEEN TIMESTAMP '2017-05-01 00:00:00' AND TIMESTAMP '2019-12-20 00:00:00'
),
bounded AS (
    SELECT k.point, k.date,
           CASE WHEN k.v > b.hi THEN b.hi WHEN k.v < b.lo THEN b.lo ELSE k.v END AS v
    FROM kept k LEFT JOIN point_bounds b ON k.point = b.point
),
resampled AS (
    SELECT point, time_bucket(INTERVAL '{step} seconds', date, TIMESTAMP '1970-01-01') AS date,
           avg(v) AS value
    FROM bounded GROUP BY 1, 2
)"""


_RULES = """
rule_points AS (
    SELECT trim(p) AS point, max(lo) AS lo, min(hi) AS hi
    FROM (SELECT unnest(string_split(name, ',')) AS p, "min" AS lo, "max" AS hi FROM range_rules)
    GROUP BY 1
),
filtered AS (
    SELECT s.point, s.date, s.value
    FROM resampled s LEFT JOIN rule_points r ON s.point = r.point
    WHERE r.point IS NULL
       OR ((r.lo IS NULL OR s.value >= r.lo) AND (r.hi IS NULL OR s.value <= r.hi))
)"""


def _grid(source: str, step: int) -> str:
    return f"""
spans AS (SELECT point, min(date) AS lo, max(date) AS hi FROM {source} GROUP BY point),
slots AS (
    SELECT point, unnest(generate_series(lo, hi, INTERVAL '{step} seconds')) AS date FROM spans
),
grid AS (
    SELECT g.point, g.date, s.value,
           coalesce(
               last_value(s.value IGNORE NULLS) OVER (
                   PARTITION BY g.point ORDER BY g.date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               first_value(s.value IGNORE NULLS) OVER (
                   PARTITION BY g.point ORDER BY g.date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
           ) AS filled
    FROM slots g LEFT JOIN {source} s ON g.point = s.point AND g.date = s.date
)"""


_MEMBERS = """
members AS (
    SELECT DISTINCT chn AS feature, unnest(string_split(kks, ' ')) AS point,
           len(string_split(kks, ' ')) AS declared
    FROM feature_catalog
    WHERE kks IS NOT NULL AND NOT starts_with(kks, 'LAB.')
)"""

_FUSED = """
fused AS (
    SELECT m.feature, g.date,
           CASE
               WHEN count(g.filled) = 0 THEN NULL
               WHEN any_value(m.declared) <= 2 THEN avg(g.filled)
               WHEN any_value(m.declared) = 3 THEN median(g.filled)
               WHEN count(g.filled) >= 3 THEN
                   (sum(g.filled) - min(g.filled) - max(g.filled)) / (count(g.filled) - 2)
               ELSE avg(g.filled)
           END AS value
    FROM grid g JOIN members m ON g.point = m.point AND m.point <> ''
    GROUP BY m.feature, g.date
)"""

_LAB = """
lab_catalog AS (
    SELECT chn AS measure, kks AS point, id
    FROM feature_catalog
    WHERE starts_with(kks, 'LAB.')
      AND chn IN ('moisture', 'ash', 'volatiles', 'net_calorific', 'flyash_combustible',
                  'slag_combustible')
),
lab_long AS (
    SELECT sampled_at, measure, value FROM lab_results
    UNPIVOT INCLUDE NULLS (value FOR measure IN
        (moisture, ash, volatiles, net_calorific, flyash_combustible, slag_combustible))
),
lab_series AS (
    SELECT l.measure AS feature, l.sampled_at AS date, avg(l.value) AS value
    FROM lab_long l JOIN lab_catalog c ON l.measure = c.measure
    WHERE l.value IS NOT NULL AND NOT isnan(l.value)
    GROUP BY 1, 2
)"""


def _features(step: int, source: str = "sensor_readings") -> str:
    return (
        "WITH"
        + _resampled(step, source)
        + ","
        + _RULES
        + ","
        + _grid("filtered", step)
        + ","
        + _MEMBERS
        + ","
        + _FUSED
        + ","
        + _LAB
        + """,
series AS (
    SELECT feature, date, value FROM fused WHERE feature NOT IN (SELECT feature FROM lab_series)
    UNION ALL
    SELECT feature, date, value FROM lab_series
),
sensor_features AS (SELECT id, chn FROM feature_catalog WHERE kks IS NOT NULL),
anchor_dates AS (
    SELECT DISTINCT s.date FROM series s
    JOIN feature_catalog c ON c.id = 0 AND s.feature = c.chn
),
aligned AS (
    SELECT f.id, f.chn AS feature, a.date, s.value
    FROM anchor_dates a CROSS JOIN sensor_features f
    LEFT JOIN series s ON s.feature = f.chn AND s.date = a.date
)"""
    )


_MILLS = ("a", "b", "c", "d", "e", "f")


def _derived(step: int, source: str = "sensor_readings") -> str:
    n = 7 * 24 * 3600 // step
    lo, hi = n // 2, (n - 1) // 2
    feeds = " + ".join(f"feeder_{m}_rate" for m in _MILLS)
    cols = ",\n           ".join(
        f"max(value) FILTER (WHERE feature = '{c}') AS {c}"
        for c in ["unit_load"]
        + [f"feeder_{m}_rate" for m in _MILLS]
        + [f"mill_{m}_current" for m in _MILLS]
    )
    means = ",\n           ".join(
        f"avg(CASE WHEN mill_{m}_current > 15 THEN feeder_{m}_rate / NULLIF(mill_{m}_current, 0) END) AS m_{m}"
        for m in _MILLS
    )
    raw = ",\n           ".join(
        f"CASE WHEN w.mill_{m}_current < 15 THEN k.m_{m} "
        f"ELSE w.feeder_{m}_rate / NULLIF(w.mill_{m}_current, 0) END AS r_{m}"
        for m in _MILLS
    )
    ffill = ",\n           ".join(
        f"""coalesce(
               last_value(r_{m} IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               first_value(r_{m} IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
           ) AS r_{m}"""
        for m in _MILLS
    )
    smooth = ",\n           ".join(
        f"coalesce(sum(r_{m}) OVER (ORDER BY date ROWS BETWEEN {lo} PRECEDING AND {hi} FOLLOWING), 0) / {n}.0 AS ratio_{m}"
        for m in _MILLS
    )
    ratio_rows = "\n    UNION ALL ".join(
        f"SELECT 'ratio_{m}' AS feature, date, ratio_{m} AS value FROM smoothed" for m in _MILLS
    )
    return (
        _features(step, source)
        + f""",
filled AS (
    SELECT id, feature, date,
           coalesce(
               last_value(value IGNORE NULLS) OVER (
                   PARTITION BY feature ORDER BY date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               first_value(value IGNORE NULLS) OVER (
                   PARTITION BY feature ORDER BY date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
           ) AS value
    FROM aligned
),
wide AS (
    SELECT date,
           {cols}
    FROM filled GROUP BY date
),
mill_means AS (
    SELECT {means}
    FROM wide
),
raw_ratios AS (
    SELECT w.date,
           {raw}
    FROM wide w CROSS JOIN mill_means k
),
ratios AS (
    SELECT date,
           {ffill}
    FROM raw_ratios
),
smoothed AS (
    SELECT date,
           {smooth}
    FROM ratios
),
fit AS (
    SELECT regr_slope({feeds}, unit_load) AS a, regr_intercept({feeds}, unit_load) AS b FROM wide
),
extra AS (
    SELECT w.date, ({feeds}) - (f.a * w.unit_load + f.b) AS value FROM wide w CROSS JOIN fit f
),
derived AS (
    SELECT feature, date, value FROM filled
    UNION ALL {ratio_rows}
    UNION ALL SELECT 'extra_coal' AS feature, date, value FROM extra
)"""
    )


def _result(step: int, source: str = "sensor_readings") -> str:
    feeds = [f"feeder_{m}_rate" for m in _MILLS]
    cols = ",\n           ".join(
        f"max(value) FILTER (WHERE feature = '{c}') AS {c}" for c in ["unit_load", *feeds]
    )
    total = " + ".join(f"coalesce({f}, 0)" for f in feeds)
    anyf = " OR ".join(f"coalesce({f}, 0) >= 1" for f in feeds)
    return (
        _derived(step, source)
        + f""",
gate_wide AS (
    SELECT date,
           {cols}
    FROM derived GROUP BY date
),
kept_dates AS (
    SELECT date FROM gate_wide
    WHERE unit_load >= 200 AND ({total}) >= 1 AND ({anyf})
),
projected AS (
    SELECT c.id, d.feature, d.date,
           CASE WHEN d.feature IN ({", ".join(f"'{f}'" for f in feeds)}) THEN coalesce(d.value, 0)
                ELSE d.value END AS value
    FROM derived d
    JOIN kept_dates k ON d.date = k.date
    JOIN feature_catalog c ON c.chn = d.feature
    UNION ALL
    SELECT c.id, c.chn, k.date, NULL
    FROM feature_catalog c CROSS JOIN kept_dates k
    WHERE c.kks IS NULL AND c.chn NOT IN ('extra_coal', {", ".join(f"'ratio_{m}'" for m in _MILLS)}, 'date')
),
rounded AS (
    SELECT id, feature, date, round_even(value, 4) AS value FROM projected
),
result AS (
    SELECT id, feature, epoch(date)::BIGINT AS date,
           coalesce(
               last_value(value IGNORE NULLS) OVER (
                   PARTITION BY feature ORDER BY date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               first_value(value IGNORE NULLS) OVER (
                   PARTITION BY feature ORDER BY date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
           ) AS value
    FROM rounded
)"""
    )


# ------------------------------------------------------------------ raw exports

FILE_POINTS_SQL = """
SELECT DISTINCT file_name, translate(split_part(file_name, '_20', 1), '-/', '__') AS point
FROM export_lines
WHERE strpos(file_name, '_') > 0
"""

CONVERTED_READINGS_SQL = (
    "WITH"
    + _CLEAN_LINES
    + f"""
SELECT file_name, line_no,
       translate(split_part(file_name, '_20', 1), '-/', '__') AS point,
       CASE WHEN regexp_full_match(f1, {_INTEGER}) THEN TRY_CAST(f1 AS BIGINT) END AS row_number,
       {_PARSED_DATE} AS date,
       CASE WHEN regexp_full_match(f3, {_DECIMAL}) THEN TRY_CAST(f3 AS DOUBLE) END AS value,
       NULLIF(f4, '') AS status
FROM data
"""
)

QUARANTINED_LINES_SQL = (
    "WITH"
    + _CLEAN_LINES
    + f""",
checked AS (
SELECT file_name, line_no, line,
       CASE
           WHEN len(f) <> 4 THEN 'fields'
           WHEN f1 <> '' AND NOT regexp_full_match(f1, {_INTEGER}) THEN 'row_number'
           WHEN ({_PARSED_DATE}) IS NULL THEN 'date'
           WHEN f3 <> '' AND NOT regexp_full_match(f3, {_DECIMAL}) THEN 'value'
       END AS reason
FROM data
)
SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""
)

# ------------------------------------------------------------------ lab results

LAB_READINGS_SQL = (
    "WITH"
    + _LAB
    + """
SELECT c.point, NULL::BIGINT AS row_number, l.sampled_at AS date, l.value, '0' AS status
FROM lab_long l JOIN lab_catalog c ON l.measure = c.measure
"""
)

LAB_FEATURE_SERIES_SQL = "WITH" + _LAB + "\nSELECT feature, date, value FROM lab_series\n"

CONFLICTING_LAB_SAMPLES_SQL = """
WITH nan_free AS (
        SELECT sampled_at,
               CASE WHEN isnan(moisture) THEN NULL ELSE moisture END AS moisture,
               CASE WHEN isnan(ash) THEN NULL ELSE ash END AS ash,
               CASE WHEN isnan(volatiles) THEN NULL ELSE volatiles END AS volatiles,
               CASE WHEN isnan(net_calorific) THEN NULL ELSE net_calorific END AS net_calorific,
               CASE WHEN isnan(flyash_combustible) THEN NULL ELSE flyash_combustible END AS flyash_combustible,
               CASE WHEN isnan(slag_combustible) THEN NULL ELSE slag_combustible END AS slag_combustible
        FROM lab_results
),
long AS (
    SELECT sampled_at, measure, value FROM nan_free
    UNPIVOT INCLUDE NULLS (value FOR measure IN
        (moisture, ash, volatiles, net_calorific, flyash_combustible, slag_combustible))
)
SELECT sampled_at, measure, count(*) AS copies, min(value) AS min_value, max(value) AS max_value
FROM long
GROUP BY sampled_at, measure
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) >= 2
"""

# ------------------------------------------------------------------ reading reports

POINT_STATISTICS_SQL = f"""
SELECT point,
       round_even(max(v), 4) AS max_value,
       round_even(min(v), 4) AS min_value,
       round_even(avg(v), 4) AS avg_value
FROM (SELECT point, {_NAN} AS v FROM sensor_readings)
GROUP BY point
"""

EXTENDED_POINT_STATISTICS_SQL = f"""
WITH v AS (SELECT point, date, {_NAN} AS v FROM sensor_readings),
counts AS (SELECT point, v, count(*) AS c FROM v WHERE v IS NOT NULL GROUP BY point, v),
cum AS (
    SELECT point, v,
           sum(c) OVER (PARTITION BY point ORDER BY v) AS le,
           sum(c) OVER (PARTITION BY point) AS n
    FROM counts
),
quart AS (
    SELECT point,
           min(v) FILTER (WHERE le >= 0.25 * n) AS p25,
           min(v) FILTER (WHERE le >= 0.75 * n) AS p75
    FROM cum GROUP BY point
),
per_date AS (SELECT point, date, CASE WHEN min(v) = max(v) THEN min(v) ELSE avg(v) END AS v FROM v WHERE v IS NOT NULL GROUP BY point, date),
rep AS (
    SELECT point, count(*) FILTER (WHERE v = prev) AS repeats
    FROM (SELECT point, v, lag(v) OVER (PARTITION BY point ORDER BY date) AS prev FROM per_date)
    GROUP BY point
),
base AS (
    SELECT point, count(*) AS rows, count(v) AS "values", max(v) AS max_value,
           min(v) AS min_value, avg(v) AS avg_value, stddev_samp(v) AS stddev
    FROM v GROUP BY point
)
SELECT b.point, b.rows, b."values", b.max_value, b.min_value, b.avg_value, b.stddev,
       q.p25, q.p75, coalesce(r.repeats, 0) AS repeats
FROM base b LEFT JOIN quart q ON b.point = q.point LEFT JOIN rep r ON b.point = r.point
"""

CONFLICTING_READINGS_SQL = f"""
WITH v AS (SELECT point, date, {_NAN} AS v, loaded_at FROM sensor_readings)
SELECT point, date, count(*) AS copies,
       count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       min(v) AS min_value, max(v) AS max_value,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM v
GROUP BY point, date
HAVING count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) >= 2
"""

LATEST_READINGS_SQL = f"""
SELECT point, date, row_number, value, status, loaded_at
FROM sensor_readings
QUALIFY row_number() OVER (
    PARTITION BY point, date
    ORDER BY loaded_at DESC, {_NAN} DESC NULLS LAST, row_number DESC NULLS LAST,
             status DESC NULLS LAST) = 1
"""

DAILY_POINT_COVERAGE_SQL = f"""
WITH v AS (SELECT point, date, {_NAN} AS v FROM sensor_readings)
SELECT point, CAST(date AS DATE) AS day, count(*) AS readings, count(v) AS valued,
       count(DISTINCT CASE WHEN v IS NOT NULL
                      THEN time_bucket(INTERVAL '20 seconds', date, TIMESTAMP '1970-01-01') END) AS buckets,
       min(date) AS first_at, max(date) AS last_at
FROM v
GROUP BY point, CAST(date AS DATE)
"""

STUCK_RUNS_SQL = f"""
WITH per_date AS (
    SELECT point, date, CASE WHEN min(v) = max(v) THEN min(v) ELSE avg(v) END AS v
    FROM (SELECT point, date, {_NAN} AS v FROM sensor_readings)
    WHERE v IS NOT NULL GROUP BY point, date
),
marked AS (
    SELECT *, CASE WHEN lag(v) OVER w IS NULL OR v <> lag(v) OVER w THEN 1 ELSE 0 END AS start
    FROM per_date WINDOW w AS (PARTITION BY point ORDER BY date)
),
runs AS (
    SELECT *, sum(start) OVER (PARTITION BY point ORDER BY date) AS run FROM marked
)
SELECT point, min(date) AS run_start, max(date) AS run_end, count(*) AS length, any_value(v) AS value
FROM runs GROUP BY point, run
HAVING count(*) >= 30
"""

OUT_OF_BOUNDS_COUNTS_SQL = f"""
WITH b AS (SELECT name AS point, min("min") AS lo, max("max") AS hi FROM sensor_bounds GROUP BY name),
v AS (SELECT point, {_NAN} AS v FROM sensor_readings)
SELECT v.point, count(*) AS rows, count(*) FILTER (WHERE v.v IS NULL) AS missing,
       count(*) FILTER (WHERE v.v < b.lo) AS below, count(*) FILTER (WHERE v.v > b.hi) AS above,
       bool_or(b.point IS NOT NULL) AS bounded
FROM v LEFT JOIN b ON v.point = b.point
GROUP BY v.point
"""

BOUNDED_VALUES_SQL = f"""
WITH b AS (SELECT name AS point, min("min") AS lo, max("max") AS hi FROM sensor_bounds GROUP BY name),
v AS (SELECT point, date, {_NAN} AS value FROM sensor_readings)
SELECT v.point, v.date, v.value, b.lo, b.hi,
       CASE WHEN v.value > b.hi THEN b.hi WHEN v.value < b.lo THEN b.lo ELSE v.value END AS clipped,
       CASE WHEN v.value < b.lo OR v.value > b.hi THEN NULL ELSE v.value END AS nulled,
       CASE WHEN v.value IS NULL THEN NULL
            ELSE NOT (coalesce(v.value < b.lo, false) OR coalesce(v.value > b.hi, false)) END AS in_bounds
FROM v LEFT JOIN b ON v.point = b.point
"""

# ------------------------------------------------------------------ catalog

CATALOG_MEMBERS_SQL = """
SELECT id AS feature_id, chn AS feature, CAST(p.pos - 1 AS INTEGER) AS position, p.point,
       CAST(len(string_split(kks, ' ')) AS INTEGER) AS members,
       CASE len(string_split(kks, ' ')) WHEN 1 THEN 'identity' WHEN 2 THEN 'mean'
            WHEN 3 THEN 'median' ELSE 'trimmed_mean' END AS method,
       starts_with(kks, 'LAB.') AS lab
FROM feature_catalog,
     LATERAL (SELECT unnest(string_split(kks, ' ')) AS point,
                     unnest(range(1, len(string_split(kks, ' ')) + 1)) AS pos) p
WHERE kks IS NOT NULL
"""

UNSKIPPED_FEATURES_SQL = """
SELECT id, chn FROM feature_catalog WHERE chn NOT IN (SELECT chn_name FROM skip_list)
"""

BOUNDARY_DISAGREEMENTS_SQL = """
WITH b AS (SELECT name AS point, min("min") AS lo, max("max") AS hi FROM sensor_bounds GROUP BY name),
m AS (
    SELECT chn AS feature, unnest(string_split(kks, ' ')) AS point,
           len(string_split(kks, ' ')) AS members
    FROM feature_catalog WHERE kks IS NOT NULL AND len(string_split(kks, ' ')) >= 2
),
g AS (
    SELECT m.feature, any_value(m.members) AS members,
           count(DISTINCT b.lo) + max(CASE WHEN b.lo IS NULL THEN 1 ELSE 0 END) > 1 AS min_differs,
           count(DISTINCT b.hi) + max(CASE WHEN b.hi IS NULL THEN 1 ELSE 0 END) > 1 AS max_differs
    FROM m LEFT JOIN b ON m.point = b.point
    GROUP BY m.feature
)
SELECT feature, CAST(members AS INTEGER) AS members, min_differs, max_differs
FROM g WHERE min_differs OR max_differs
"""

CATALOG_PROBLEMS_SQL = """
WITH pts AS (
    SELECT chn AS feature, unnest(string_split(kks, ' ')) AS point
    FROM feature_catalog WHERE kks IS NOT NULL
),
real AS (SELECT DISTINCT feature, point FROM pts WHERE point <> ''),
bound_rows AS (SELECT name AS point, count(*) AS n FROM sensor_bounds GROUP BY name),
shared AS (
    SELECT point FROM real GROUP BY point HAVING count(DISTINCT feature) > 1
)
SELECT DISTINCT * FROM (
    SELECT 'duplicate_chn' AS "check", chn AS feature, NULL::VARCHAR AS point
    FROM feature_catalog GROUP BY chn HAVING count(*) > 1
    UNION ALL
    SELECT 'shared_point', r.feature, r.point FROM real r JOIN shared s ON r.point = s.point
    UNION ALL
    SELECT 'no_bounds', r.feature, r.point FROM real r LEFT JOIN bound_rows b ON r.point = b.point
    WHERE b.point IS NULL AND NOT starts_with(r.point, 'LAB.')
    UNION ALL
    SELECT 'duplicate_bounds', r.feature, r.point FROM real r JOIN bound_rows b ON r.point = b.point
    WHERE b.n > 1
    UNION ALL
    SELECT 'empty_member', feature, point FROM pts WHERE point = ''
    UNION ALL
    SELECT 'no_members', chn, NULL::VARCHAR FROM feature_catalog
    WHERE kks IS NULL AND chn NOT IN ('extra_coal', 'ratio_a', 'ratio_b', 'ratio_c', 'ratio_d',
                                      'ratio_e', 'ratio_f', 'date')
)
"""

MISSING_POINTS_SQL = """
WITH m AS (
    SELECT DISTINCT chn AS feature, unnest(string_split(kks, ' ')) AS point
    FROM feature_catalog WHERE kks IS NOT NULL AND NOT starts_with(kks, 'LAB.')
),
present AS (SELECT DISTINCT point FROM sensor_readings),
flag AS (
    SELECT m.feature, m.point, p.point IS NOT NULL AS present
    FROM m LEFT JOIN present p ON m.point = p.point
)
SELECT feature, point, NOT bool_or(present) OVER (PARTITION BY feature) AS all_missing
FROM flag
QUALIFY NOT present
"""

# ------------------------------------------------------------------ resampling

RESAMPLED_SERIES_SQL = "WITH" + _resampled(NATIVE_STEP) + "\nSELECT point, date, value FROM resampled\n"

RULE_FILTERED_SERIES_SQL = (
    "WITH" + _resampled(NATIVE_STEP) + "," + _RULES + "\nSELECT point, date, value FROM filtered\n"
)

OUTAGE_FILTERED_SERIES_SQL = (
    "WITH"
    + _resampled(NATIVE_STEP)
    + """
SELECT point, date, value FROM resampled
WHERE NOT (
       (date >= TIMESTAMP '2017-06-11' AND date < TIMESTAMP '2017-07-11')
    OR (date >= TIMESTAMP '2018-03-22' AND date < TIMESTAMP '2018-04-14')
    OR (date >= TIMESTAMP '2018-05-08' AND date < TIMESTAMP '2018-05-24')
    OR (date >= TIMESTAMP '2018-07-25' AND date < TIMESTAMP '2018-09-25')
    OR (date >= TIMESTAMP '2019-04-30' AND date < TIMESTAMP '2019-05-19')
    OR CAST(date AS DATE) IN (DATE '2017-09-23', DATE '2017-10-05', DATE '2019-01-20'))
"""
)

DENSE_GRID_SQL = (
    "WITH"
    + _resampled(GRID_STEP)
    + ","
    + _grid("resampled", GRID_STEP)
    + "\nSELECT point, date, value, filled FROM grid\n"
)

SMOOTHED_GRID_SQL = (
    "WITH"
    + _resampled(GRID_STEP)
    + ","
    + _grid("resampled", GRID_STEP)
    + f"""
SELECT point, date, filled,
       coalesce(sum(filled) OVER (PARTITION BY point ORDER BY date
                ROWS BETWEEN {WINDOW_ROWS // 2} PRECEDING AND {(WINDOW_ROWS - 1) // 2} FOLLOWING), 0)
       / {WINDOW_ROWS}.0 AS smoothed
FROM grid
"""
)

LAB_POINT_GRID_SQL = (
    "WITH"
    + _LAB
    + f""",
lab_kept AS (
    SELECT c.point, time_bucket(INTERVAL '{GRID_STEP} seconds', l.sampled_at, TIMESTAMP '1970-01-01') AS date,
           avg(CASE WHEN isnan(l.value) THEN NULL ELSE l.value END) AS value
    FROM lab_long l JOIN lab_catalog c ON l.measure = c.measure
    WHERE l.sampled_at BETWEEN TIMESTAMP '2017-05-01 00:00:00' AND TIMESTAMP '2019-12-20 00:00:00'
    GROUP BY 1, 2
),"""
    + _grid("lab_kept", GRID_STEP)
    + "\nSELECT point, date, value, filled FROM grid\n"
)

EXPORTED_POINTS_SQL = (
    "WITH"
    + _resampled(NATIVE_STEP)
    + """,
listed AS (
    SELECT point, min(id * 1000 + pos) AS ord FROM (
        SELECT id, unnest(string_split(kks, ' ')) AS point,
               unnest(range(len(string_split(kks, ' ')))) AS pos
        FROM feature_catalog WHERE id < 13 AND kks IS NOT NULL)
    WHERE point <> '' GROUP BY point
),
first_point AS (SELECT point FROM listed ORDER BY ord LIMIT 1),
anchor AS (SELECT DISTINCT date FROM resampled WHERE point = (SELECT point FROM first_point))
SELECT l.point, a.date, round_even(r.value, 4) AS value
FROM anchor a CROSS JOIN listed l
LEFT JOIN resampled r ON r.point = l.point AND r.date = a.date
"""
)

# ------------------------------------------------------------------ features

FUSED_FEATURES_SQL = (
    "WITH"
    + _resampled(GRID_STEP)
    + ","
    + _RULES
    + ","
    + _grid("filtered", GRID_STEP)
    + ","
    + _MEMBERS
    + ","
    + _FUSED
    + "\nSELECT feature, date, value FROM fused\n"
)

ALIGNED_FEATURES_SQL = _features(GRID_STEP) + "\nSELECT feature, date, value FROM aligned\n"

FEATURE_STATISTICS_SQL = (
    _features(GRID_STEP)
    + """
SELECT feature, round_even(max(value), 4) AS max_value, round_even(min(value), 4) AS min_value,
       round_even(avg(value), 4) AS avg_value
FROM series GROUP BY feature
"""
)

FEATURE_COVERAGE_SQL = (
    _features(GRID_STEP)
    + """
SELECT f.chn AS feature, (SELECT count(*) FROM anchor_dates) AS anchor_rows, count(a.value) AS present,
       CASE WHEN (SELECT count(*) FROM anchor_dates) > 0
            THEN count(a.value) / (SELECT count(*) FROM anchor_dates) END AS share
FROM sensor_features f LEFT JOIN aligned a ON a.feature = f.chn
GROUP BY f.chn
"""
)

DERIVED_FEATURES_SQL = _derived(GRID_STEP) + "\nSELECT feature, date, value FROM derived\n"

_FEEDS_SUM = " + ".join(f"feeder_{m}_rate" for m in _MILLS)

MILL_RATIO_MEANS_SQL = (
    _derived(GRID_STEP)
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{m}' AS mill, "
        f"avg(CASE WHEN mill_{m}_current > 15 THEN feeder_{m}_rate / mill_{m}_current END) AS mean_ratio, "
        f"count(CASE WHEN mill_{m}_current > 15 THEN feeder_{m}_rate / mill_{m}_current END) AS rows FROM wide"
        for m in _MILLS
    )
    + "\n"
)

EXTRA_COAL_FIT_SQL = (
    _derived(GRID_STEP)
    + f""",
xy AS (SELECT unit_load AS x, {_FEEDS_SUM} AS y FROM wide WHERE unit_load IS NOT NULL AND ({_FEEDS_SUM}) IS NOT NULL),
line AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_count(y, x) AS rows FROM xy)
SELECT l.slope, l.intercept, l.rows,
       CASE WHEN l.slope IS NOT NULL THEN
           (SELECT sqrt(avg(power(xy.y - (l.slope * xy.x + l.intercept), 2))) FROM xy) END AS rmse
FROM line l
"""
)

GATE_COUNTS_SQL = (
    _derived(GRID_STEP)
    + f""",
gw AS (
    SELECT date,
           max(value) FILTER (WHERE feature = 'unit_load') AS unit_load,
           {", ".join(f"coalesce(max(value) FILTER (WHERE feature = 'feeder_{m}_rate'), 0) AS f_{m}" for m in _MILLS)}
    FROM derived GROUP BY date
),
flags AS (
    SELECT coalesce(unit_load >= 200, false) AS l,
           coalesce(unit_load >= 200, false) AND ({" + ".join(f"f_{m}" for m in _MILLS)}) >= 1 AS t,
           coalesce(unit_load >= 200, false) AND ({" + ".join(f"f_{m}" for m in _MILLS)}) >= 1
               AND ({" OR ".join(f"f_{m} >= 1" for m in _MILLS)}) AS a
    FROM gw
),
c AS (
    SELECT count(*) AS i, count(*) FILTER (WHERE l) AS l, count(*) FILTER (WHERE t) AS t,
           count(*) FILTER (WHERE a) AS a
    FROM flags
)
SELECT 'input' AS stage, i AS rows, 0 AS removed FROM c
UNION ALL SELECT 'load', l, i - l FROM c
UNION ALL SELECT 'feed_total', t, l - t FROM c
UNION ALL SELECT 'any_feeder', a, t - a FROM c
"""
)

FINAL_RESULT_SQL = _result(GRID_STEP) + "\nSELECT feature, date, value FROM result\n"

NORMALIZED_STATISTICS_SQL = (
    _result(GRID_STEP)
    + """
SELECT c.chn AS feature, count(r.value) AS rows,
       avg((r.value - c."min") / (c."max" - c."min")) AS mean,
       stddev_samp((r.value - c."min") / (c."max" - c."min")) AS std
FROM feature_catalog c LEFT JOIN result r ON c.chn = r.feature
WHERE c."max" > c."min" AND c.chn <> 'date'
GROUP BY c.chn
"""
)

FEATURE_TABLE_SQL = FINAL_RESULT_SQL

# ------------------------------------------------------------------ streams and merges

STREAMED_POINT_STATISTICS_SQL = f"""
SELECT point, count(*) AS rows, count(v) AS "values", max(v) AS max_value, min(v) AS min_value,
       avg(v) AS avg_value, max(loaded_at) AS last_loaded_at
FROM (SELECT point, {_NAN} AS v, loaded_at FROM sensor_readings)
GROUP BY point
"""

OUT_OF_BOUNDS_ALERTS_SQL = f"""
WITH b AS (SELECT name AS point, min("min") AS lo, max("max") AS hi FROM sensor_bounds GROUP BY name),
v AS (SELECT point, date, {_NAN} AS value, loaded_at FROM sensor_readings)
SELECT v.point, v.date, v.value,
       CASE WHEN v.value < b.lo THEN b.lo ELSE b.hi END AS bound,
       CASE WHEN v.value < b.lo THEN 'below' ELSE 'above' END AS side,
       v.loaded_at
FROM v JOIN b ON v.point = b.point
WHERE v.value IS NOT NULL AND (v.value < b.lo OR v.value > b.hi)
"""

FIRST_DELIVERIES_SQL = """
SELECT point, date, value, row_number, status, loaded_at
FROM sensor_readings
QUALIFY row_number() OVER (
    PARTITION BY point, date, value
    ORDER BY loaded_at ASC, status DESC NULLS LAST, row_number DESC NULLS LAST) = 1
"""

LATE_ARRIVALS_SQL = """
WITH late AS (
    SELECT point, date, loaded_at,
           (epoch_us(loaded_at) - epoch_us(date)) / 3600000000.0 AS delay
    FROM sensor_readings
)
SELECT point, CAST(loaded_at AS DATE) AS load_day, count(*) AS late_rows,
       max(delay) AS max_delay_hours, min(date) AS oldest_date
FROM late WHERE delay > 24
GROUP BY point, CAST(loaded_at AS DATE)
"""

RESAMPLED_AFTER_MERGE_SQL = (
    "WITH"
    + _CLEAN_LINES
    + f""",
converted AS (
    SELECT file_name, line_no,
           translate(split_part(file_name, '_20', 1), '-/', '__') AS point,
           {_PARSED_DATE} AS date,
           CASE WHEN regexp_full_match(f3, {_DECIMAL}) THEN TRY_CAST(f3 AS DOUBLE) END AS value
    FROM data
),
new_rows AS (
    SELECT point, date, value FROM converted WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY point, date ORDER BY file_name DESC, line_no DESC) = 1
),
merged AS (
    SELECT s.point, s.date, s.value FROM sensor_readings s
    WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.point = s.point AND n.date = s.date)
    UNION ALL
    SELECT point, date, value FROM new_rows
),
point_bounds AS (
    SELECT name AS point, min("min") AS lo, max("max") AS hi FROM sensor_bounds GROUP BY name
),
kept AS (
    SELECT point, date, {_NAN} AS v FROM merged
    WHERE date BETWEEN TIMESTAMP '2017-05-01 00:00:00' AND TIMESTAMP '2019-12-20 00:00:00'
),
bounded AS (
    SELECT k.point, k.date,
           CASE WHEN k.v > b.hi THEN b.hi WHEN k.v < b.lo THEN b.lo ELSE k.v END AS v
    FROM kept k LEFT JOIN point_bounds b ON k.point = b.point
)
SELECT point, time_bucket(INTERVAL '{NATIVE_STEP} seconds', date, TIMESTAMP '1970-01-01') AS date,
       avg(v) AS value
FROM bounded GROUP BY 1, 2
"""
)

BOUNDING_MODE_MEANS_SQL = f"""
WITH b AS (SELECT name AS point, min("min") AS lo, max("max") AS hi FROM sensor_bounds GROUP BY name),
v AS (
    SELECT point, date, {_NAN} AS value FROM sensor_readings
    WHERE date BETWEEN TIMESTAMP '2017-05-01 00:00:00' AND TIMESTAMP '2019-12-20 00:00:00'
)
SELECT v.point, time_bucket(INTERVAL '{NATIVE_STEP} seconds', v.date, TIMESTAMP '1970-01-01') AS date,
       avg(CASE WHEN v.value > b.hi THEN b.hi WHEN v.value < b.lo THEN b.lo ELSE v.value END) AS clipped_mean,
       avg(CASE WHEN v.value < b.lo OR v.value > b.hi THEN NULL ELSE v.value END) AS nulled_mean,
       count(*) FILTER (WHERE v.value IS NOT NULL
                        AND NOT (coalesce(v.value < b.lo, false) OR coalesce(v.value > b.hi, false))) AS kept_rows,
       count(*) AS rows
FROM v LEFT JOIN b ON v.point = b.point
GROUP BY 1, 2
"""

# ------------------------------------------------------------------ continuous readings

IMPORTED_READINGS_SQL = f"SELECT * EXCLUDE (line_no) FROM ({CONVERTED_READINGS_SQL})"

CONTINUOUS_FEATURES_SQL = _features(NATIVE_STEP, "continuous_readings") + "\nSELECT feature, date, value FROM fused\n"

CONTINUOUS_FEATURE_TABLE_SQL = _result(NATIVE_STEP, "continuous_readings") + "\nSELECT feature, date, value FROM result\n"

DAILY_COAL_SQL = (
    _features(NATIVE_STEP, "continuous_readings")
    + f""",
times AS (
    SELECT date, max(value) FILTER (WHERE feature = 'unit_load') AS load,
           coalesce(sum(value) FILTER (WHERE feature IN ({", ".join(f"'feeder_{m}_rate'" for m in _MILLS)})), 0) AS feed
    FROM fused GROUP BY date
),
days AS (
    SELECT date::DATE AS day, sum(load) / 180 AS energy_mwh, sum(feed) / 180 AS coal_t
    FROM times WHERE load IS NOT NULL GROUP BY 1
),
samples AS (SELECT date, value FROM lab_series WHERE feature = 'net_calorific'),
known AS (
    SELECT d.*, coalesce((SELECT arg_max(value, date) FROM samples s WHERE s.date < d.day + 1),
                         (SELECT arg_min(value, date) FROM samples s WHERE s.date >= d.day + 1)) AS calorific
    FROM days d
)
SELECT day, energy_mwh, coal_t, coal_t / nullif(energy_mwh, 0) AS coal_per_mwh, calorific,
       coal_t * calorific / nullif(energy_mwh, 0) AS heat_rate
FROM known
"""
)

DOWN_PERIODS_SQL = f"""
WITH members AS (SELECT DISTINCT unnest(string_split(kks, ' ')) AS point FROM feature_catalog WHERE chn = 'unit_load'),
hours AS (
    SELECT date_trunc('hour', date) AS hour, median({_NAN}) AS load
    FROM continuous_readings SEMI JOIN members USING (point)
    WHERE ({_NAN}) IS NOT NULL GROUP BY 1
),
down AS (SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (ORDER BY hour) AS run FROM hours WHERE load < 200)
SELECT min(hour) AS start_at, max(hour) + INTERVAL 1 HOUR AS end_at, count(*) AS hours, max(load) AS max_load
FROM down GROUP BY run
"""

SENSOR_DRIFT_SQL = (
    "WITH"
    + _resampled(NATIVE_STEP, "continuous_readings")
    + """,
members AS (
    SELECT DISTINCT id AS feature_id, chn AS feature, "min" AS lo, "max" AS hi, unnest(string_split(kks, ' ')) AS point
    FROM feature_catalog
),
known AS (SELECT m.*, r.date, r.value FROM members m JOIN resampled r USING (point) WHERE r.value IS NOT NULL),
levels AS (SELECT feature_id, date, median(value) AS level FROM known GROUP BY 1, 2 HAVING count(*) > 1)
SELECT feature_id, feature, point, date::DATE AS day, count(*) AS compared, avg(value - level) AS mean_deviation,
       avg(abs(value - level)) AS mean_abs_deviation,
       CASE WHEN any_value(hi) > any_value(lo) THEN avg(abs(value - level)) / (any_value(hi) - any_value(lo)) END AS relative
FROM known JOIN levels USING (feature_id, date)
GROUP BY feature_id, feature, point, date::DATE
"""
)

FILLED_GAPS_SQL = (
    "WITH"
    + _resampled(NATIVE_STEP, "continuous_readings")
    + """,
pairs AS (
    SELECT point, date AS gap_start, value AS carried,
           lead(date) OVER following AS gap_end, lead(value) OVER following AS next_value
    FROM resampled WHERE value IS NOT NULL
    WINDOW following AS (PARTITION BY point ORDER BY date)
)
SELECT point, gap_start, gap_end, (epoch(gap_end - gap_start) / 20)::BIGINT - 1 AS missing, carried, next_value
FROM pairs WHERE gap_end - gap_start > INTERVAL 1 HOUR
"""
)

LAB_ALIGNMENT_SQL = (
    "WITH"
    + _resampled(NATIVE_STEP)
    + ","
    + _RULES
    + ","
    + _LAB
    + """,
spans AS (
    SELECT point, min(date) AS first, max(date) AS last
    FROM filtered SEMI JOIN (SELECT unnest(string_split(kks, ' ')) AS point FROM feature_catalog WHERE id = 0) USING (point)
    GROUP BY point
),
counted AS (
    SELECT feature, count(*) AS samples,
           count(*) FILTER (WHERE epoch_us(date) % 20000000 = 0
               AND EXISTS (SELECT 1 FROM spans WHERE s.date BETWEEN first AND last)) AS on_anchor
    FROM lab_series s GROUP BY feature
)
SELECT DISTINCT c.measure AS feature, coalesce(samples, 0) AS samples, coalesce(on_anchor, 0) AS on_anchor, on_anchor / samples AS share
FROM lab_catalog c LEFT JOIN counted ON feature = measure
"""
)

FEED_LINE_BACKTEST_SQL = (
    _features(NATIVE_STEP, "continuous_readings")
    + f""",
wide AS (
    SELECT date, max(value) FILTER (WHERE feature = 'unit_load') AS x,
           {" + ".join(f"max(value) FILTER (WHERE feature = 'feeder_{m}_rate')" for m in _MILLS)} AS y
    FROM fused GROUP BY date
),
times AS (SELECT date::DATE AS day, x, y FROM wide WHERE x IS NOT NULL AND y IS NOT NULL),
days AS (SELECT DISTINCT day FROM times),
lines AS (
    SELECT d.day, count(t.x) AS fitted_rows,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
    FROM days d LEFT JOIN times t ON t.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY d.day
)
SELECT day, any_value(fitted_rows) AS fitted_rows, count(*) AS rows, any_value(slope) AS slope,
       any_value(intercept) AS intercept, avg(y - slope * x - intercept) AS bias,
       sqrt(avg((y - slope * x - intercept) ** 2)) AS rmse
FROM times JOIN lines USING (day) GROUP BY day
"""
)

DELIVERY_DRIFT_SQL = f"""
WITH valued AS (
    SELECT point, date_trunc('month', loaded_at)::DATE AS delivery, {_NAN} AS v
    FROM sensor_readings WHERE loaded_at IS NOT NULL AND ({_NAN}) IS NOT NULL
),
deliveries AS (SELECT point, delivery, count(*) AS n, quantile_disc(v, 0.5) AS median FROM valued GROUP BY ALL),
pairs AS (
    SELECT *, lag(delivery) OVER w AS previous, lag(n) OVER w AS previous_n, lag(median) OVER w AS previous_median
    FROM deliveries WINDOW w AS (PARTITION BY point ORDER BY delivery)
),
shares AS (
    SELECT p.*, sum((r.delivery = p.delivery)::INT) OVER w / p.n
              - sum((r.delivery = p.previous)::INT) OVER w / p.previous_n AS gap
    FROM pairs p JOIN valued r ON r.point IS NOT DISTINCT FROM p.point AND r.delivery IN (p.delivery, p.previous)
    WHERE p.previous IS NOT NULL WINDOW w AS (PARTITION BY p.point, p.delivery ORDER BY r.v)
)
SELECT point, delivery, previous, n AS rows, previous_n AS previous_rows, median, previous_median, max(abs(gap)) AS distance
FROM shares GROUP BY ALL
"""
