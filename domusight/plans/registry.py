"""Client registry maintenance: parse, validate, upsert with sequential addresses, export.

The registry is pipe-delimited text in two layouts, ``machine|name|key|suffix``
(current; extra fields ignored) and ``name|key|suffix`` (legacy, machine id
``unknown``).  Each client gets address ``10.0.0.<suffix>``.  A batch of
registration requests must give exactly what applying the requests one at a
time in ``seq`` order would give; here the whole batch is one set of joins and
aggregates instead of a loop:

- a machine with a current-layout entry is updated (all its entries take the
  request's name and key and keep their suffixes), unless one of its entries
  has a non-integer suffix, which fails every request for it;
- every other machine is new: machines are numbered by their first valid
  request, and the i-th new machine gets suffix ``next_suffix + i``, since each
  allocation raises the maximum by exactly one;
- a machine's stored values are those of its last valid request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domusight.functions.text import strip
from domusight.operators import versioned
from domusight.operators.numbering import consecutive_index
from domusight.session import job_dir
from domusight.sources import tables
from domusight.sources.registry_text import write_registry_text

ADDRESS_PREFIX = "10.0.0."
LEGACY_MACHINE_ID = "unknown"
MIN_KEY_LENGTH = 20

ENTRY_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("public_key", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("ip_suffix", T.LongType()),
    T.StructField("is_legacy", T.BooleanType()),
])
ENTRY_COLUMNS = [f.name for f in ENTRY_SCHEMA.fields]

OUTCOME_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("assigned_ip", T.StringType()),
    T.StructField("is_new", T.BooleanType()),
    T.StructField("error", T.StringType()),
])


def integer_suffix(text: Column) -> Column:
    """The suffix as an integer when it is an optional sign and ASCII digits only."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def registry_entries(lines: DataFrame) -> DataFrame:
    """Entries of registry lines ``(line_no, line)``: comments, blanks and short lines dropped."""
    s = strip("line")
    parsed = lines.select("line_no", s.alias("_s")).where((F.col("_s") != "") & ~F.col("_s").startswith("#"))
    parts = F.split(F.col("_s"), r"\|", -1)
    n = F.size(parts)
    current = n >= 4
    def field(i_current: int, i_legacy: int) -> Column:
        return strip(F.when(current, parts[i_current]).otherwise(parts[i_legacy]))

    suffix = field(3, 2)
    return parsed.where(n >= 3).select(
        F.col("line_no").cast("bigint").alias("line_no"),
        F.when(current, strip(parts[0])).otherwise(F.lit(LEGACY_MACHINE_ID)).alias("machine_id"),
        field(1, 0).alias("name"),
        field(2, 1).alias("public_key"),
        F.concat(F.lit(ADDRESS_PREFIX), suffix).alias("ip"),
        integer_suffix(suffix).alias("ip_suffix"),
        (n == 3).alias("is_legacy"),
    )


def registry_ingest(lines: DataFrame) -> DataFrame:
    """Entries plus ``total``, their number, on every row (a scalar subquery, not a window)."""
    entries = registry_entries(lines)
    return entries.withColumn("total", entries.agg(F.count(F.lit(1))).scalar())


REGISTRY_INGEST_SQL = """
WITH s AS (
  SELECT line_no, regexp_replace(line, '^[\\s\\x1c-\\x1f\\x85\\xa0]+|[\\s\\x1c-\\x1f\\x85\\xa0]+$', '', 'g') AS s
  FROM registry_lines),
p AS (SELECT line_no, string_split(s, '|') AS parts FROM s WHERE s <> '' AND NOT starts_with(s, '#')),
e AS (
  SELECT line_no, len(parts) >= 4 AS cur, len(parts) = 3 AS is_legacy,
         list_transform(parts, lambda x: regexp_replace(x, '^[\\s\\x1c-\\x1f\\x85\\xa0]+|[\\s\\x1c-\\x1f\\x85\\xa0]+$', '', 'g')) AS f
  FROM p WHERE len(parts) >= 3)
SELECT line_no::BIGINT AS line_no,
       CASE WHEN cur THEN f[1] ELSE 'unknown' END AS machine_id,
       CASE WHEN cur THEN f[2] ELSE f[1] END AS name,
       CASE WHEN cur THEN f[3] ELSE f[2] END AS public_key,
       '10.0.0.' || CASE WHEN cur THEN f[4] ELSE f[3] END AS ip,
       CASE WHEN regexp_full_match(CASE WHEN cur THEN f[4] ELSE f[3] END, '[+-]?[0-9]+')
            THEN try_cast(CASE WHEN cur THEN f[4] ELSE f[3] END AS BIGINT) END AS ip_suffix,
       is_legacy,
       (count(*) OVER ())::BIGINT AS total
FROM e
"""


def registry_ingest_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Parse the registry lines, store the entries as a table and read them back."""
    target = table_dir or job_dir(spark, "registry")
    path = versioned.write_version(registry_entries(tables.registry_lines(spark, tables_dir)), f"{target}/entries",
                                   versioned.next_number(spark, f"{target}/entries"))
    entries = spark.read.schema(ENTRY_SCHEMA).parquet(path)
    return entries.withColumn("total", entries.agg(F.count(F.lit(1))).scalar())


# Characters that end a line of text; a field holding one would split its registry line.
LINE_BREAKS = r"[\n\r\x{0b}\x{0c}\x{1c}-\x{1e}\x{85}\x{2028}\x{2029}]"


def validate_registrations(requests: DataFrame) -> DataFrame:
    """Strip ids and keys, resolve default names, and flag the first problem of each request."""
    mid, key = strip("machine_id"), strip("public_key")
    given = F.col("client_name")
    name = F.when(given.isNull() | (given == ""), F.concat(F.lit("client-"), F.substring(mid, 1, 8))).otherwise(given)
    bad_char = (
        mid.startswith("#") | mid.contains("|") | key.contains("|") | name.contains("|")
        | mid.rlike(LINE_BREAKS) | key.rlike(LINE_BREAKS) | name.rlike(LINE_BREAKS)
    )
    error = (
        F.when(F.length(key) < MIN_KEY_LENGTH, F.lit("invalid_public_key"))
        .when(mid == "", F.lit("missing_machine_id"))
        .when(bad_char, F.lit("invalid_character"))
    )
    return requests.select(
        F.col("seq").cast("bigint").alias("seq"), mid.alias("machine_id"), key.alias("public_key"),
        name.alias("client_name"), error.alias("error"),
    )


_DUCK_STRIP = "regexp_replace({0}, '^[\\s\\x1c-\\x1f\\x85\\xa0]+|[\\s\\x1c-\\x1f\\x85\\xa0]+$', '', 'g')"
VALIDATE_REGISTRATIONS_SQL = """
WITH s AS (
  SELECT seq, MID AS machine_id, KEY AS public_key,
         CASE WHEN client_name IS NULL OR client_name = '' THEN 'client-' || substr(MID, 1, 8)
              ELSE client_name END AS client_name
  FROM registration_requests)
SELECT seq, machine_id, public_key, client_name,
  CASE WHEN length(public_key) < 20 THEN 'invalid_public_key'
       WHEN machine_id = '' THEN 'missing_machine_id'
       WHEN starts_with(machine_id, '#') OR contains(machine_id, '|') OR contains(public_key, '|')
            OR contains(client_name, '|')
            OR regexp_matches(machine_id || public_key || client_name, '[\\n\\r\\x0b\\x0c\\x1c-\\x1e\\x85\\x{2028}\\x{2029}]')
       THEN 'invalid_character' END AS error
FROM s
""".replace("MID", _DUCK_STRIP.format("machine_id")).replace("KEY", _DUCK_STRIP.format("public_key"))


def validate_registrations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip ids and keys, resolve default names, and flag the first problem of each request.

    Reads ``registration_requests`` from ``tables_dir``.
    """
    return validate_registrations(tables.registration_requests(spark, tables_dir))


def next_suffix(entries: DataFrame) -> Column:
    """One more than the highest integer suffix, at least 2, as a scalar subquery."""
    return entries.agg(
        (F.greatest(F.coalesce(F.max("ip_suffix"), F.lit(1)), F.lit(1)) + 1).cast("bigint")
    ).scalar()


def registry_next_suffix(entries: DataFrame) -> DataFrame:
    """One row: the next free address suffix; gaps below the maximum are not reused."""
    return entries.agg((F.greatest(F.coalesce(F.max("ip_suffix"), F.lit(1)), F.lit(1)) + 1).cast("bigint").alias("next_suffix"))


REGISTRY_NEXT_SUFFIX_SQL = f"""
WITH e AS ({REGISTRY_INGEST_SQL})
SELECT (greatest(coalesce(max(ip_suffix), 1), 1) + 1)::BIGINT AS next_suffix FROM e
"""


def registry_next_suffix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the next free address suffix; gaps below the maximum are not reused.

    Reads ``registry_lines`` from ``tables_dir``.
    """
    return registry_next_suffix(registry_entries(tables.registry_lines(spark, tables_dir)))


def _address(suffix: str) -> Column:
    """The client address of an integer suffix; however the registry wrote it, '05' or '+5' is 5."""
    return F.concat(F.lit(ADDRESS_PREFIX), F.col(suffix).cast("string"))


def _machine_plan(entries: DataFrame, checked: DataFrame) -> DataFrame:
    """Per machine reached by a valid request: state, address and final values.

    ``_state`` is 'invalid' (a matched entry has a non-integer suffix), 'existing'
    or 'new'.  New machines are numbered by their first valid request.
    """
    current = entries.where(~F.col("is_legacy"))
    known = current.groupBy("machine_id").agg(
        F.max(F.col("ip_suffix").isNull()).alias("_bad"),
        F.max_by(_address("ip_suffix"), "line_no").alias("_last_ip"),
        F.count(F.lit(1)).cast("bigint").alias("_entries"),
    )
    valid = checked.where(F.col("error").isNull())
    # Partial aggregates: a machine named by a tenth of all requests is reduced map-side.
    requested = valid.groupBy("machine_id").agg(
        F.min("seq").alias("_first"),
        F.max("seq").alias("_last_seq"),
        F.max_by(F.struct("client_name", "public_key"), "seq").alias("_final"),
    )
    machines = requested.join(known, "machine_id", "left")
    state = F.when(F.col("_bad"), F.lit("invalid")).when(F.col("_entries").isNotNull(), F.lit("existing")).otherwise(
        F.lit("new"))
    machines = machines.withColumn("_state", state)
    fresh = consecutive_index(machines.where(F.col("_state") == "new"), [F.col("_first")], "_rank", start=0)
    start = next_suffix(entries)
    top_line = entries.agg(F.coalesce(F.max("line_no"), F.lit(0)).cast("bigint")).scalar()
    fresh = fresh.select(
        "machine_id", (start + F.col("_rank")).alias("_suffix"), (top_line + 1 + F.col("_rank")).alias("_line_no"))
    return machines.join(fresh, "machine_id", "left").withColumn(
        "_ip",
        F.when(F.col("_state") == "existing", F.col("_last_ip"))
        .when(F.col("_state") == "new", _address("_suffix")),
    )


def _outcomes(checked: DataFrame, plan: DataFrame) -> DataFrame:
    joined = checked.join(plan.select("machine_id", "_state", "_ip", "_first"), "machine_id", "left")
    error = F.coalesce(F.col("error"), F.when(F.col("_state") == "invalid", F.lit("invalid_suffix")))
    ok = error.isNull()
    return joined.select(
        "seq", "machine_id", "client_name",
        F.when(ok, F.col("_ip")).alias("assigned_ip"),
        F.when(ok, (F.col("_state") == "new") & (F.col("seq") == F.col("_first"))).alias("is_new"),
        error.alias("error"),
    )


def _updated_registry(entries: DataFrame, plan: DataFrame) -> DataFrame:
    updates = plan.where(F.col("_state") == "existing").select(
        "machine_id", F.col("_final.client_name").alias("_name"), F.col("_final.public_key").alias("_key"),
        F.lit(False).alias("_match_legacy"))
    kept = entries.select(*ENTRY_COLUMNS).join(
        updates, (entries["machine_id"] == updates["machine_id"]) & (entries["is_legacy"] == updates["_match_legacy"]),
        "left",
    ).select(
        entries["line_no"], entries["machine_id"],
        F.coalesce(F.col("_name"), entries["name"]).alias("name"),
        F.coalesce(F.col("_key"), entries["public_key"]).alias("public_key"),
        F.when(F.col("_key").isNotNull(), _address("ip_suffix")).otherwise(entries["ip"]).alias("ip"), entries["ip_suffix"], entries["is_legacy"],
    )
    added = plan.where(F.col("_state") == "new").select(
        F.col("_line_no").alias("line_no"), "machine_id", F.col("_final.client_name").alias("name"),
        F.col("_final.public_key").alias("public_key"), F.col("_ip").alias("ip"),
        F.col("_suffix").cast("bigint").alias("ip_suffix"), F.lit(False).alias("is_legacy"),
    )
    return kept.unionByName(added)


def registry_upsert(entries: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of requests: returns (new registry entries, one outcome per request)."""
    entries = entries.select(*ENTRY_COLUMNS)
    checked = validate_registrations(requests)
    plan = _machine_plan(entries, checked)
    return _updated_registry(entries, plan), _outcomes(checked, plan)


def registry_changes(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Machines a batch added or updated, with their final values."""
    entries = entries.select(*ENTRY_COLUMNS)
    plan = _machine_plan(entries, validate_registrations(requests)).where(F.col("_state") != "invalid")
    return plan.select(
        "machine_id",
        F.when(F.col("_state") == "new", F.lit("added")).otherwise(F.lit("updated")).alias("change"),
        F.coalesce(F.col("_entries"), F.lit(1)).cast("bigint").alias("entries"),
        F.col("_final.client_name").alias("name"), F.col("_final.public_key").alias("public_key"),
        F.col("_last_seq").alias("last_seq"),
    )


def registry_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machines a batch added or updated, with their final values.

    Reads ``registry_lines`` and ``registration_requests`` from ``tables_dir``.
    """
    entries = registry_entries(tables.registry_lines(spark, tables_dir))
    return registry_changes(entries, tables.registration_requests(spark, tables_dir))


def apply_registrations(spark: SparkSession, entries: DataFrame, requests: DataFrame, table_dir: str,
                        version: int | None = None) -> tuple[str, str, str]:
    """Store the new registry (the old one untouched), its text export and the outcomes as the latest versions."""
    if version is None:
        version = versioned.next_number(spark, *(f"{table_dir}/{name}" for name in ("entries", "text", "outcomes")))
    registry, outcomes = registry_upsert(entries, requests)
    registry_path = versioned.write_version(registry, f"{table_dir}/entries", version)
    stored = spark.read.schema(ENTRY_SCHEMA).parquet(registry_path)
    text_path = versioned.new_version_path(f"{table_dir}/text", version)
    write_registry(stored, text_path)
    outcomes_path = versioned.write_version(outcomes, f"{table_dir}/outcomes", version)
    return registry_path, text_path, outcomes_path


def registry_upsert_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply all registration requests to the registry; returns the stored outcomes."""
    target = table_dir or job_dir(spark, "registry")
    entries = registry_entries(tables.registry_lines(spark, tables_dir))
    _, _, outcomes_path = apply_registrations(spark, entries, tables.registration_requests(spark, tables_dir), target)
    return spark.read.schema(OUTCOME_SCHEMA).parquet(outcomes_path)


def registry_text_lines(entries: DataFrame) -> DataFrame:
    """Entries as pipe-delimited lines numbered 1, 2, ... in line order."""
    suffix = F.expr(f"substring(ip, {len(ADDRESS_PREFIX) + 1})")
    line = F.when(F.col("is_legacy"), F.concat_ws("|", "name", "public_key", suffix)).otherwise(
        F.concat_ws("|", "machine_id", "name", "public_key", suffix))
    return consecutive_index(entries.select(F.col("line_no").alias("_order"), line.alias("line")),
                             [F.col("_order")], "line_no").select("line_no", "line")


def write_registry(entries: DataFrame, path: str) -> None:
    """Write registry entries as registry text at a new ``path`` (comments and short lines are not kept)."""
    write_registry_text(registry_text_lines(entries), path)


def registry_text_export(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write the entries of ``lines`` as text at ``path`` (a new location) and return the lines."""
    out = registry_text_lines(registry_entries(lines))
    write_registry_text(out, path)
    return out


def registry_text_export_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the entries of ``lines`` as text at ``path`` (a new location) and return the lines.

    Reads ``registry_lines`` from ``tables_dir``.
    """
    target = path or f"{job_dir(spark, 'registry_text')}/clients"
    registry_text_export(spark, tables.registry_lines(spark, tables_dir), target)
    from domusight.sources.registry_text import read_registry_text
    return read_registry_text(spark, target)


REGISTRY_TEXT_EXPORT_SQL = f"""
WITH e AS ({REGISTRY_INGEST_SQL})
SELECT row_number() OVER (ORDER BY line_no)::BIGINT AS line_no,
       CASE WHEN is_legacy THEN name || '|' || public_key || '|' || substr(ip, 8)
            ELSE machine_id || '|' || name || '|' || public_key || '|' || substr(ip, 8) END AS line
FROM e ORDER BY line_no
"""


def registry_duplicate_machines(entries: DataFrame) -> DataFrame:
    """Machine ids on several current-layout entries, with their suffixes in line order."""
    suffix = F.expr(f"substring(ip, {len(ADDRESS_PREFIX) + 1})")
    groups = entries.where(~F.col("is_legacy")).groupBy("machine_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"),
        F.array_sort(F.collect_list(F.struct(F.col("line_no").alias("n"), suffix.alias("s")))).alias("_items"),
    )
    return groups.where(F.col("entries") >= 2).select(
        "machine_id", "entries", "first_line_no", "last_line_no", F.transform("_items", lambda x: x["s"]).alias("suffixes"))


REGISTRY_DUPLICATE_MACHINES_SQL = f"""
WITH e AS ({REGISTRY_INGEST_SQL})
SELECT machine_id, count(*)::BIGINT AS entries, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       list(substr(ip, 8) ORDER BY line_no) AS suffixes
FROM e WHERE NOT is_legacy GROUP BY machine_id HAVING count(*) >= 2
"""


def registry_duplicate_machines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine ids on several current-layout entries, with their suffixes in line order.

    Reads ``registry_lines`` from ``tables_dir``.
    """
    return registry_duplicate_machines(registry_entries(tables.registry_lines(spark, tables_dir)))


def registry_suffix_conflicts(entries: DataFrame) -> DataFrame:
    """Integer suffixes held by several entries (either layout): two clients, one address."""
    groups = entries.where(F.col("ip_suffix").isNotNull()).groupBy("ip_suffix").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.array_sort(F.collect_list(F.struct(F.col("line_no").alias("n"), F.col("machine_id").alias("m")))).alias("_items"),
    )
    return groups.where(F.col("entries") >= 2).select(
        "ip_suffix", "entries", F.transform("_items", lambda x: x["n"]).alias("line_nos"),
        F.transform("_items", lambda x: x["m"]).alias("machine_ids"))


REGISTRY_SUFFIX_CONFLICTS_SQL = f"""
WITH e AS ({REGISTRY_INGEST_SQL})
SELECT ip_suffix, count(*)::BIGINT AS entries, list(line_no ORDER BY line_no) AS line_nos,
       list(machine_id ORDER BY line_no) AS machine_ids
FROM e WHERE ip_suffix IS NOT NULL GROUP BY ip_suffix HAVING count(*) >= 2
"""


def registry_suffix_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer suffixes held by several entries (either layout): two clients, one address.

    Reads ``registry_lines`` from ``tables_dir``.
    """
    return registry_suffix_conflicts(registry_entries(tables.registry_lines(spark, tables_dir)))


# Largest host number of the 10.0.0.0/24 client network.
LAST_HOST_SUFFIX = 254


def registry_address_capacity(entries: DataFrame) -> DataFrame:
    """One row: how much of the client network the registry uses, and entries beyond it.

    Suffixes are allocated without a cap, so an entry above the last host
    number has an address that does not exist; ``free_suffixes`` counts the
    host numbers above the highest used one that allocation can still hand out.
    """
    suffix = F.col("ip_suffix")
    return entries.agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.count_if(suffix.isNotNull()).cast("bigint").alias("integer_suffixes"),
        F.max(suffix).alias("highest_suffix"),
        F.count_if(suffix > LAST_HOST_SUFFIX).cast("bigint").alias("beyond_network"),
        F.count_if(suffix < 1).cast("bigint").alias("below_network"),
        F.greatest(F.lit(LAST_HOST_SUFFIX) - F.greatest(F.coalesce(F.max(suffix), F.lit(1)), F.lit(1)), F.lit(0))
        .cast("bigint").alias("free_suffixes"),
    )


REGISTRY_ADDRESS_CAPACITY_SQL = f"""
WITH e AS ({REGISTRY_INGEST_SQL})
SELECT count(*)::BIGINT AS entries, count(ip_suffix)::BIGINT AS integer_suffixes, max(ip_suffix) AS highest_suffix,
       count(*) FILTER (WHERE ip_suffix > 254)::BIGINT AS beyond_network,
       count(*) FILTER (WHERE ip_suffix < 1)::BIGINT AS below_network,
       greatest(254 - greatest(coalesce(max(ip_suffix), 1), 1), 0)::BIGINT AS free_suffixes
FROM e
"""


def registry_address_capacity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address use of the registry parsed from ``registry_lines`` of ``tables_dir``."""
    return registry_address_capacity(registry_entries(tables.registry_lines(spark, tables_dir)))
