"""DuckDB statements that state what the jobs in ``tripstar.plans.jobs`` return.

They run over the source tables registered as views under their own names
(taxi_trips, taxi_zones, payment_types, trip_types, fetch_control) and serve
as independent checks of the Spark jobs.  Two translation details:

* Spark rounds a double half away from zero on its shortest decimal text
  (1.005 -> 1.01); DuckDB rounds the binary value, so the statements round
  ``x::VARCHAR::DECIMAL(38,20)`` instead.
* Content keys hash the text of each field.  DuckDB prints timestamps and
  doubles as Spark does except for doubles of magnitude >= 1e7 or < 1e-3,
  which Spark writes in scientific form; the statements assume none occur.
"""

from __future__ import annotations

# Spark-style two-place rounding of a double expression.
_R2 = "round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE"


def _r2(x: str) -> str:
    return _R2.format(x=x)


_HASHED = [
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_zone_id",
    "dropoff_zone_id",
    "payment_id",
    "trip_type_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
]

_KEY = "sha256(concat_ws('||', {}))".format(
    ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in _HASHED)
)

_TYPED_COLUMNS = """
    pickup_datetime, dropoff_datetime, pickup_zone_id, dropoff_zone_id, payment_id,
    trip_type_id, passenger_count, trip_distance, fare_amount, total_amount, year, month"""

# typed -> keyed -> valid -> measured trips, shared by most statements.
TRIP_STAGES = f"""
typed AS (
  SELECT CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
         CAST(lpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
         TRY_CAST(PULocationID AS INTEGER) AS pickup_zone_id,
         TRY_CAST(DOLocationID AS INTEGER) AS dropoff_zone_id,
         TRY_CAST(payment_type AS INTEGER) AS payment_id,
         TRY_CAST(trip_type AS INTEGER) AS trip_type_id,
         TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
         CAST(trip_distance AS DOUBLE) AS trip_distance,
         CAST(fare_amount AS DOUBLE) AS fare_amount,
         CAST(total_amount AS DOUBLE) AS total_amount,
         CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
         file_name
  FROM taxi_trips
),
keyed AS (
  SELECT {_KEY} AS deterministic_hash_key, *
  FROM typed
),
valid AS (
  SELECT * FROM keyed
  WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
    AND payment_id IS NOT NULL AND trip_type_id IS NOT NULL
    AND passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0
    AND dropoff_datetime > pickup_datetime
),
km AS (
  SELECT *, {_r2("trip_distance * 1.60934::DOUBLE")} AS km,
         {_r2("(epoch(date_trunc('second', dropoff_datetime))"
              " - epoch(date_trunc('second', pickup_datetime))) / 60.0::DOUBLE")} AS minutes
  FROM valid
),
measured AS (
  SELECT deterministic_hash_key, pickup_datetime, dropoff_datetime, pickup_zone_id,
         dropoff_zone_id, payment_id, trip_type_id, passenger_count,
         km AS trip_distance, fare_amount, total_amount, year, month,
         minutes AS trip_duration,
         CASE WHEN minutes = 0 THEN NULL ELSE {_r2("km / (minutes / 60.0::DOUBLE)")} END
           AS average_speed,
         {_r2("total_amount - fare_amount")} AS extra_charge
  FROM km
)"""


def _quartile_pass(name: str, source: str, column: str) -> str:
    """CTEs {name}_q (q1, q3, lower, upper fences) and {name} (rows within)."""
    return f"""
{name}_ranked AS (
  SELECT {column} AS x, row_number() OVER (ORDER BY {column}) AS rn,
         count(*) OVER () AS n
  FROM {source} WHERE {column} IS NOT NULL
),
{name}_q AS (
  SELECT min(x) FILTER (WHERE rn >= ceil(0.25 * n)) AS q1,
         min(x) FILTER (WHERE rn >= ceil(0.75 * n)) AS q3
  FROM {name}_ranked
),
{name}_f AS (
  SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
  FROM {name}_q
),
{name} AS (
  SELECT s.* FROM {source} s, {name}_f f
  WHERE s.{column} >= f.lower_fence AND s.{column} <= f.upper_fence
)"""


CHAINED = (
    _quartile_pass("pass1", "measured", "trip_distance")
    + ","
    + _quartile_pass("pass2", "pass1", "trip_duration")
    + ","
    + _quartile_pass("pass3", "pass2", "average_speed")
)

def _part(i: int) -> str:
    """The i-th '/'-separated part of the trimmed zone name, NULL when missing."""
    name = "trim(Zone, ' ')"
    return (
        f"CASE WHEN len(string_split({name}, '/')) >= {i} "
        f"THEN string_split({name}, '/')[{i}] END"
    )


# One row per content key (smallest year, month) of the exactly fenced trips.
FACT = f"""{TRIP_STAGES},{CHAINED},
fact AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY deterministic_hash_key ORDER BY year, month) AS rk
    FROM pass3) WHERE rk = 1
),
payment_labels AS (
  SELECT code, min(label) AS payment_type FROM (
    SELECT TRY_CAST(trim(payment_type_code) AS INTEGER) AS code, trim(payment_type, ' ') AS label,
           file_name,
           min(file_name) OVER (PARTITION BY TRY_CAST(trim(payment_type_code) AS INTEGER)) AS first
    FROM payment_types) WHERE code IS NOT NULL AND file_name = first
  GROUP BY code
),
zone_rows AS (
  SELECT TRY_CAST(trim(LocationID) AS INTEGER) AS zone_id,
         trim(Borough, ' ') AS borough, trim(service_zone, ' ') AS service_zone,
         {_part(1)} AS zone1, {_part(2)} AS zone2,
         file_name
  FROM taxi_zones
),
zones AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zone_id
             ORDER BY borough NULLS FIRST, service_zone NULLS FIRST, zone1 NULLS FIRST,
                      zone2 NULLS FIRST) AS rk
    FROM zone_rows z
    WHERE zone_id IS NOT NULL
      AND file_name = (SELECT min(file_name) FROM zone_rows y WHERE y.zone_id = z.zone_id)
  ) WHERE rk = 1
)"""

TRIPS_HASH_KEY = f"""WITH {TRIP_STAGES}
SELECT deterministic_hash_key, {_TYPED_COLUMNS} FROM keyed"""

VALID_TRIPS = f"""WITH {TRIP_STAGES}
SELECT deterministic_hash_key, {_TYPED_COLUMNS} FROM valid"""

TRIP_MEASURES = f"""WITH {TRIP_STAGES}
SELECT * FROM measured"""

REJECTS_BY_RULE = f"""WITH {TRIP_STAGES},
flags AS (
  SELECT (pickup_datetime IS NULL)::INT AS pickup_time_present,
         (dropoff_datetime IS NULL)::INT AS dropoff_time_present,
         (pickup_zone_id IS NULL)::INT AS pickup_zone_present,
         (dropoff_zone_id IS NULL)::INT AS dropoff_zone_present,
         (payment_id IS NULL)::INT AS payment_present,
         (trip_type_id IS NULL)::INT AS trip_type_present,
         (NOT coalesce(passenger_count > 0, false))::INT AS passengers_positive,
         (NOT coalesce(trip_distance > 0, false))::INT AS distance_positive,
         (NOT coalesce(fare_amount > 0, false))::INT AS fare_positive,
         (NOT coalesce(total_amount > 0, false))::INT AS total_positive,
         (NOT coalesce(dropoff_datetime > pickup_datetime, false))::INT AS dropoff_after_pickup
  FROM keyed
),
counted AS (SELECT *, pickup_time_present + dropoff_time_present + pickup_zone_present
  + dropoff_zone_present + payment_present + trip_type_present + passengers_positive
  + distance_positive + fare_positive + total_positive + dropoff_after_pickup AS total FROM flags),
long AS (
  UNPIVOT counted ON pickup_time_present, dropoff_time_present, pickup_zone_present,
    dropoff_zone_present, payment_present, trip_type_present, passengers_positive,
    distance_positive, fare_positive, total_positive, dropoff_after_pickup
  INTO NAME rule VALUE broken
)
SELECT rule, sum(broken)::BIGINT AS violations,
       sum(CASE WHEN total = 1 THEN broken ELSE 0 END)::BIGINT AS only_rule
FROM long GROUP BY rule"""

QUARTILES_EXACT = f"""WITH {TRIP_STAGES},
long AS (
  SELECT 'trip_distance' AS attribute, trip_distance AS x FROM measured
  UNION ALL SELECT 'trip_duration', trip_duration FROM measured
  UNION ALL SELECT 'average_speed', average_speed FROM measured
),
ranked AS (
  SELECT attribute, x, row_number() OVER (PARTITION BY attribute ORDER BY x) AS rn,
         count(*) OVER (PARTITION BY attribute) AS n
  FROM long WHERE x IS NOT NULL
),
q AS (
  SELECT attribute, max(n) AS n,
         min(x) FILTER (WHERE rn >= ceil(0.25 * n)) AS q1,
         min(x) FILTER (WHERE rn >= ceil(0.75 * n)) AS q3
  FROM ranked GROUP BY attribute
)
SELECT attribute, n::BIGINT AS n, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence
FROM q"""

DISTANCE_FENCE = f"""WITH {TRIP_STAGES},{_quartile_pass("pass1", "measured", "trip_distance")}
SELECT * FROM pass1"""

CHAINED_FENCES = f"""WITH {TRIP_STAGES},{CHAINED}
SELECT * FROM pass3"""

PAYMENT_FARE_REVENUE = f"""WITH {FACT}
SELECT payment_type, trips, fare_revenue,
       CAST(row_number() OVER (ORDER BY fare_revenue DESC, payment_type ASC NULLS LAST) AS INTEGER)
         AS place
FROM (
  SELECT l.payment_type, count(*)::BIGINT AS trips,
         sum(CAST(f.fare_amount AS DECIMAL(18,2)))::DOUBLE AS fare_revenue
  FROM fact f LEFT JOIN payment_labels l ON f.payment_id = l.code
  GROUP BY l.payment_type
)"""

PAYMENT_PREFERENCE = f"""WITH {FACT}
SELECT payment_type, trips,
       CAST(row_number() OVER (ORDER BY trips DESC, payment_type ASC NULLS LAST) AS INTEGER)
         AS place
FROM (
  SELECT l.payment_type, count(*)::BIGINT AS trips
  FROM fact f LEFT JOIN payment_labels l ON f.payment_id = l.code
  GROUP BY l.payment_type
)"""


def _borough_revenue(role: str) -> str:
    return f"""WITH {FACT}
SELECT borough, trips, total_revenue,
       CAST(row_number() OVER (ORDER BY total_revenue DESC, borough ASC NULLS LAST) AS INTEGER)
         AS place
FROM (
  SELECT z.borough, count(*)::BIGINT AS trips,
         sum(CAST(f.total_amount AS DECIMAL(18,2)))::DOUBLE AS total_revenue
  FROM fact f LEFT JOIN zones z ON f.{role}_zone_id = z.zone_id
  GROUP BY z.borough
)"""


BOROUGH_REVENUE = _borough_revenue("pickup")
BOROUGH_REVENUE_DROPOFF = _borough_revenue("dropoff")

MONTHLY_AVG_DISTANCE = f"""WITH {FACT}
SELECT year, month, count(*)::BIGINT AS trips,
       sum(CAST(trip_distance AS DECIMAL(18,2)))::DOUBLE / count(*) AS avg_distance
FROM fact GROUP BY year, month"""

MONTHLY_TRIP_SUMMARY = f"""WITH {FACT}
SELECT year, month, count(*)::BIGINT AS trips, sum(passenger_count)::BIGINT AS passengers,
       sum(CAST(fare_amount AS DECIMAL(18,2)))::DOUBLE AS fare_revenue,
       sum(CAST(total_amount AS DECIMAL(18,2)))::DOUBLE AS total_revenue,
       sum(CAST(extra_charge AS DECIMAL(18,2)))::DOUBLE AS extra_revenue,
       sum(CAST(trip_duration AS DECIMAL(18,2)))::DOUBLE / count(trip_duration) AS avg_duration,
       sum(CAST(average_speed AS DECIMAL(18,2)))::DOUBLE / count(average_speed) AS avg_speed
FROM fact GROUP BY year, month"""

MONTHLY_PAYMENT_MIX = f"""WITH {FACT},
per AS (
  SELECT f.year, f.month, l.payment_type, count(*)::BIGINT AS trips
  FROM fact f LEFT JOIN payment_labels l ON f.payment_id = l.code
  GROUP BY f.year, f.month, l.payment_type
)
SELECT year, month, payment_type, trips,
       trips / sum(trips) OVER (PARTITION BY year, month) AS share
FROM per"""

PICKUP_ZONE_TRIP_COUNTS = f"""WITH {FACT},
per AS (
  SELECT z.zone_id, z.borough, z.zone1, z.zone2, count(*)::BIGINT AS trips,
         sum(CAST(f.total_amount AS DECIMAL(18,2)))::DOUBLE AS total_revenue
  FROM fact f LEFT JOIN zones z ON f.pickup_zone_id = z.zone_id
  GROUP BY z.zone_id, z.borough, z.zone1, z.zone2
)
SELECT *, trips / sum(trips) OVER () AS share FROM per"""

ZONE_PAIR_REVENUE = f"""WITH {FACT}
SELECT pu.zone_id AS pickup_zone_id, dz.zone_id AS dropoff_zone_id, count(*)::BIGINT AS trips,
       sum(CAST(f.total_amount AS DECIMAL(18,2)))::DOUBLE AS total_revenue,
       sum(CAST(f.trip_distance AS DECIMAL(18,2)))::DOUBLE / count(*) AS avg_distance
FROM fact f
LEFT JOIN zones pu ON f.pickup_zone_id = pu.zone_id
LEFT JOIN zones dz ON f.dropoff_zone_id = dz.zone_id
GROUP BY pu.zone_id, dz.zone_id"""

DEDUP_BY_KEY = f"""WITH {TRIP_STAGES}
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY deterministic_hash_key ORDER BY year, month) AS rk
  FROM measured) WHERE rk = 1"""

PENDING_MONTHS = """
SELECT CAST(row_number() OVER (ORDER BY year, month) AS INTEGER) AS fetch_order, year, month
FROM fetch_control WHERE enabled"""

MARK_MONTHS_LANDED = """
SELECT c.year, c.month,
       CASE WHEN l.year IS NOT NULL THEN false ELSE c.enabled END AS enabled
FROM fetch_control c
LEFT JOIN (SELECT DISTINCT year, month FROM taxi_trips) l
  ON TRY_CAST(c.year AS INTEGER) = l.year AND TRY_CAST(c.month AS INTEGER) = l.month"""

PAYMENT_NORMALIZE = """
SELECT TRY_CAST(trim(payment_type_code) AS INTEGER) AS payment_type_id,
       trim(payment_type, ' ') AS payment_type
FROM payment_types"""

TRIP_TYPE_NORMALIZE = """
SELECT TRY_CAST(trim(trip_type) AS INTEGER) AS trip_type_id,
       trim(description, ' ') AS trip_type
FROM trip_types"""

ZONE_NORMALIZE_SPLIT = f"""SELECT TRY_CAST(trim(LocationID) AS INTEGER) AS zone_id,
       trim(Borough, ' ') AS borough,
       {_part(1)} AS zone1,
       {_part(2)} AS zone2,
       trim(service_zone, ' ') AS service_zone,
       file_name
FROM taxi_zones"""

LANDED_FILE_SUMMARY = """
SELECT file_name,
       any_value(TRY_CAST(regexp_extract(file_name, 'year=(\\d+)', 1) AS INTEGER)) AS year,
       any_value(TRY_CAST(regexp_extract(file_name, 'month=(\\d+)', 1) AS INTEGER)) AS month,
       count(*)::BIGINT AS records,
       min(lpep_pickup_datetime) AS first_pickup,
       max(lpep_pickup_datetime) AS last_pickup,
       count(*) FILTER (WHERE lpep_pickup_datetime IS NOT NULL
         AND (year(lpep_pickup_datetime) <> TRY_CAST(regexp_extract(file_name, 'year=(\\d+)', 1)
                                                     AS INTEGER)
           OR month(lpep_pickup_datetime) <> TRY_CAST(regexp_extract(file_name, 'month=(\\d+)', 1)
                                                      AS INTEGER)))::BIGINT AS late_records
FROM taxi_trips GROUP BY file_name"""

DUPLICATE_TRIP_KEYS = f"""WITH {TRIP_STAGES}
SELECT deterministic_hash_key, count(*)::BIGINT AS copies,
       count(DISTINCT file_name)::BIGINT AS files,
       count(DISTINCT (year, month))::BIGINT AS months
FROM keyed GROUP BY deterministic_hash_key HAVING count(*) >= 2"""

LATE_PARTITION_TRIPS = f"""WITH {TRIP_STAGES}
SELECT year, month, year(pickup_datetime)::INTEGER AS pickup_year,
       month(pickup_datetime)::INTEGER AS pickup_month, count(*)::BIGINT AS records
FROM valid
WHERE year(pickup_datetime) <> year OR month(pickup_datetime) <> month
GROUP BY ALL"""

UNMATCHED_DIMENSION_CODES = f"""WITH {TRIP_STAGES},
one AS (SELECT DISTINCT deterministic_hash_key, pickup_zone_id, dropoff_zone_id, payment_id,
               trip_type_id FROM measured),
zone_codes AS (SELECT DISTINCT TRY_CAST(trim(LocationID) AS INTEGER) AS code FROM taxi_zones),
pay_codes AS (SELECT DISTINCT TRY_CAST(trim(payment_type_code) AS INTEGER) AS code
              FROM payment_types),
type_codes AS (SELECT DISTINCT TRY_CAST(trim(trip_type) AS INTEGER) AS code FROM trip_types),
roles AS (
  SELECT 'pickup_zone' AS role, pickup_zone_id AS code, deterministic_hash_key FROM one
  UNION ALL SELECT 'dropoff_zone', dropoff_zone_id, deterministic_hash_key FROM one
  UNION ALL SELECT 'payment', payment_id, deterministic_hash_key FROM one
  UNION ALL SELECT 'trip_type', trip_type_id, deterministic_hash_key FROM one
)
SELECT role, code, count(DISTINCT deterministic_hash_key)::BIGINT AS trips
FROM roles r
WHERE code IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM zone_codes z WHERE r.role IN ('pickup_zone', 'dropoff_zone') AND z.code = r.code
  UNION ALL SELECT 1 FROM pay_codes p WHERE r.role = 'payment' AND p.code = r.code
  UNION ALL SELECT 1 FROM type_codes t WHERE r.role = 'trip_type' AND t.code = r.code)
GROUP BY role, code"""

HOURLY_DEMAND = f"""WITH {FACT}
SELECT isodow(pickup_datetime)::INTEGER AS weekday, hour(pickup_datetime)::INTEGER AS hour,
       count(*)::BIGINT AS trips,
       sum(CAST(total_amount AS DECIMAL(18,2)))::DOUBLE AS total_revenue,
       sum(CAST(trip_distance AS DECIMAL(18,2)))::DOUBLE / count(*) AS avg_distance
FROM fact GROUP BY ALL"""

BOROUGH_FLOWS = f"""WITH {FACT}
SELECT pu.borough AS pickup_borough, dz.borough AS dropoff_borough, count(*)::BIGINT AS trips,
       sum(CAST(f.total_amount AS DECIMAL(18,2)))::DOUBLE AS total_revenue,
       sum(CAST(f.trip_distance AS DECIMAL(18,2)))::DOUBLE / count(*) AS avg_distance
FROM fact f
LEFT JOIN zones pu ON f.pickup_zone_id = pu.zone_id
LEFT JOIN zones dz ON f.dropoff_zone_id = dz.zone_id
GROUP BY ALL"""

QUALITY_FUNNEL = f"""WITH {TRIP_STAGES},{CHAINED},
r AS (SELECT year, month, count(*) AS records FROM typed GROUP BY ALL),
v AS (SELECT year, month, count(*) AS valid FROM measured GROUP BY ALL),
p1 AS (SELECT year, month, count(*) AS c FROM pass1 GROUP BY ALL),
p2 AS (SELECT year, month, count(*) AS c FROM pass2 GROUP BY ALL),
p3 AS (SELECT year, month, count(*) AS c, count(DISTINCT deterministic_hash_key) AS k
       FROM pass3 GROUP BY ALL)
SELECT r.year, r.month, r.records::BIGINT AS records,
       coalesce(v.valid, 0)::BIGINT AS valid,
       coalesce(p1.c, 0)::BIGINT AS after_distance,
       coalesce(p2.c, 0)::BIGINT AS after_duration,
       coalesce(p3.c, 0)::BIGINT AS after_speed,
       coalesce(p3.k, 0)::BIGINT AS distinct_keys
FROM r
LEFT JOIN v USING (year, month) LEFT JOIN p1 USING (year, month)
LEFT JOIN p2 USING (year, month) LEFT JOIN p3 USING (year, month)"""


def _batch_pass(name: str, source: str, column: str) -> str:
    """Per landing month: {name}_f (fences) and {name} (rows within them)."""
    return f"""
{name}_ranked AS (
  SELECT year, month, {column} AS x,
         row_number() OVER (PARTITION BY year, month ORDER BY {column}) AS rn,
         count(*) OVER (PARTITION BY year, month) AS n
  FROM {source} WHERE {column} IS NOT NULL
),
{name}_q AS (
  SELECT year, month, min(x) FILTER (WHERE rn >= ceil(0.25 * n)) AS q1,
         min(x) FILTER (WHERE rn >= ceil(0.75 * n)) AS q3
  FROM {name}_ranked GROUP BY year, month
),
{name}_f AS (
  SELECT year, month, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence,
         q3 + 1.5 * (q3 - q1) AS upper_fence
  FROM {name}_q
),
{name} AS (
  SELECT s.* FROM {source} s JOIN {name}_f f USING (year, month)
  WHERE s.{column} >= f.lower_fence AND s.{column} <= f.upper_fence
)"""


def _batch_report(i: int, name: str, source: str, column: str) -> str:
    return f"""
SELECT g.year, g.month, '{column}' AS attribute, {i} AS pass_no,
       coalesce(a.c, 0)::BIGINT AS rows_in, f.q1, f.q3, f.lower_fence, f.upper_fence,
       coalesce(b.c, 0)::BIGINT AS rows_out
FROM batches g
LEFT JOIN (SELECT year, month, count(*) AS c FROM {source} GROUP BY ALL) a USING (year, month)
LEFT JOIN {name}_f f USING (year, month)
LEFT JOIN (SELECT year, month, count(*) AS c FROM {name} GROUP BY ALL) b USING (year, month)"""


BATCH_FENCES = (
    f"WITH {TRIP_STAGES},"
    + _batch_pass("b1", "measured", "trip_distance")
    + ","
    + _batch_pass("b2", "b1", "trip_duration")
    + ","
    + _batch_pass("b3", "b2", "average_speed")
    + ",\nbatches AS (SELECT DISTINCT year, month FROM measured)"
    + _batch_report(1, "b1", "measured", "trip_distance")
    + "\nUNION ALL"
    + _batch_report(2, "b2", "b1", "trip_duration")
    + "\nUNION ALL"
    + _batch_report(3, "b3", "b2", "average_speed")
)
