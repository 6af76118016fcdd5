"""Queries that parse and audit the dump's records."""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators import audits, cleaning, profiling
from colophon.plans import publishers
from colophon.queries import definitions as sql
from colophon.sources.folders import workspace
from colophon.sources.tables import read_table, table_path


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record reduced to its entry id and its untouched publisher string."""
    return cleaning.extract_entry_ids(read_table(spark, data_dir, "dump_records"))


RAW_TABLE_SQL = f"SELECT {sql.ENTRY_ID} AS entry_id, publisher FROM dump_records"


def parse_publisher_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first publisher's cleaned name and identifiers from each record that has one."""
    return cleaning.parse_publishers(
        cleaning.drop_missing_publishers(raw_table(spark, data_dir))
    )


PARSE_PUBLISHER_STRINGS_SQL = f"""
WITH {sql.PARSED_RECORDS}
SELECT entry_id, publisher, literal, pub_omid, pub_cr FROM parsed WHERE publisher IS NOT NULL
"""


def prepare_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate publishers by name and identifiers, keeping an example publication for each."""
    records_path = table_path(data_dir, "dump_records")
    return publishers.prepare_publishers(
        spark, records_path, workspace(spark, "prepare")
    )


PREPARE_PUBLISHERS_SQL = f"WITH {sql.PUBLISHERS} SELECT * FROM publishers"


def distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per name for clustering, excluding CJK names."""
    return cleaning.deduplicate_names(
        cleaning.deduplicate_publishers(raw_table(spark, data_dir))
    )


DISTINCT_NAMES_SQL = f"WITH {sql.DISTINCT_NAMES} SELECT * FROM distinct_names"


def audit_raw_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with a strictly parsed Crossref ID, and those where default parsing differs."""
    return audits.audit_crossref_ids(raw_table(spark, data_dir))


AUDIT_RAW_PUBLISHERS_SQL = f"""
WITH ids AS (
    SELECT publisher,
           regexp_extract(string_split(publisher, '; ')[1], '{sql.ID_BLOCK}') AS id_block,
           {sql.crossref_list_sql("id_block", ";,")} AS strict_cr,
           {sql.crossref_list_sql("id_block")} AS pub_cr
    FROM dump_records
)
SELECT count(*) AS num_records, count(publisher) AS num_publishers,
       count(strict_cr) AS with_crossref, count(publisher) - count(strict_cr) AS without_crossref,
       count(*) FILTER (strict_cr IS DISTINCT FROM pub_cr) AS strict_differs
FROM ids
"""


def faulty_publisher_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed names, a major source of false matches, with their record counts."""
    return audits.find_malformed_names(raw_table(spark, data_dir))


FAULTY_PUBLISHER_NAMES_SQL = rf"""
WITH {sql.PARSED_RECORDS},
checked AS (
    SELECT literal, unnest([
        CASE WHEN NOT regexp_matches(literal, '\pL') THEN 'no_letters' END,
        CASE WHEN contains(literal, chr(65533)) THEN 'bad_encoding' END,
        CASE WHEN regexp_matches(literal, '[\x00-\x1F]') THEN 'control_character' END,
        CASE WHEN literal LIKE '%omid:%' OR literal LIKE '%crossref:%' THEN 'leftover_id' END,
        CASE WHEN literal[1] = chr(169) OR literal ILIKE 'copyright%' THEN 'copyright_notice' END,
        CASE WHEN length(literal) > 200 THEN 'too_long' END
    ]) AS fault
    FROM parsed
)
SELECT literal, fault, count(*) AS num_records FROM checked WHERE fault IS NOT NULL GROUP BY ALL
"""

_ALL_ENTRIES = sql.parse_entries_sql("""
    SELECT record_no, unnest(pieces) AS entry, generate_subscripts(pieces, 1) AS piece_no
    FROM (SELECT row_number() OVER () AS record_no, string_split(publisher, '; ') AS pieces
          FROM dump_records)
""")


def all_publisher_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per publisher, including publishers that are never listed first."""
    return audits.count_all_entries(raw_table(spark, data_dir))


ALL_PUBLISHER_ENTRIES_SQL = f"""
WITH {_ALL_ENTRIES}
SELECT literal, pub_omid, pub_cr, count(*) FILTER (piece_no = 1) AS as_first,
       count(DISTINCT record_no) - as_first AS only_later
FROM parsed WHERE literal <> '' OR pub_omid IS NOT NULL OR pub_cr IS NOT NULL
GROUP BY literal, pub_omid, pub_cr
"""


def repeated_publisher_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that are repeated within a record, a known defect of the dump."""
    return audits.find_repeated_entries(raw_table(spark, data_dir))


REPEATED_PUBLISHER_ENTRIES_SQL = f"""
WITH {_ALL_ENTRIES}
SELECT literal, count(*) AS num_records, max(repeats) AS max_repeats,
       count(*) FILTER (omids > 1) AS mixed_omid_records
FROM (SELECT literal, count(*) AS repeats, count(DISTINCT pub_omid) AS omids
      FROM parsed WHERE literal <> '' GROUP BY literal, record_no)
WHERE repeats > 1 GROUP BY literal
"""


def resource_identifier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find DOIs and other external identifiers that map to multiple publications."""
    return audits.find_resource_identifier_conflicts(
        read_table(spark, data_dir, "dump_records")
    )


RESOURCE_IDENTIFIER_CONFLICTS_SQL = f"""
WITH {sql.PARSED_RECORDS}
SELECT piece AS resource_identifier, count(DISTINCT entry_id) AS num_resources,
       count(DISTINCT literal) AS num_names
FROM (SELECT *, unnest(regexp_split_to_array(lower(id), '[{sql.WHITESPACE_CHARS}]+')) AS piece FROM parsed)
WHERE entry_id IS NOT NULL AND regexp_matches(piece, '^[^:]+:.') AND piece NOT LIKE 'omid:%'
GROUP BY piece HAVING num_resources > 1
"""


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct publication, name and OMID counts per resource type and overall."""
    return audits.approx_distinct_profile(read_table(spark, data_dir, "dump_records"))


def approx_frequent_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that occur in at least 0.1% of records, whose duplicates have the most impact.

    ``approx_records`` only needs to be an estimate, but the exact count is cheaper to compute.
    """
    frequent_names = audits.find_frequent_names(raw_table(spark, data_dir))
    return frequent_names.withColumnRenamed("num_records", "approx_records")


APPROX_FREQUENT_PUBLISHERS_SQL = f"""
WITH {sql.PARSED_RECORDS}
SELECT literal, count(*) AS approx_records FROM parsed WHERE publisher IS NOT NULL
GROUP BY literal QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
"""


def upsert_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert dump publishers into the stored ones, marking each row 'kept', 'seen' or 'added'."""
    stored_path, records_path = (
        table_path(data_dir, name) for name in ("stored_publishers", "dump_records")
    )
    return publishers.upsert_publishers(
        spark, stored_path, records_path, workspace(spark, "upsert")
    )


UPSERT_PUBLISHERS_SQL = f"""
WITH {sql.PUBLISHERS}
SELECT first(entry_id ORDER BY side DESC) AS entry_id, literal, pub_omid, pub_cr,
       CASE WHEN count(*) = 2 THEN 'seen' ELSE min(side) END AS status
FROM (SELECT *, 'kept' AS side FROM stored_publishers
      UNION ALL BY NAME SELECT *, 'added' AS side FROM publishers)
GROUP BY literal, pub_omid, pub_cr
"""


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OMIDs that were added, removed or renamed since the stored release."""
    current = cleaning.deduplicate_publishers(raw_table(spark, data_dir))
    return profiling.diff_releases(
        read_table(spark, data_dir, "stored_publishers"), current
    )


RELEASE_CHANGES_SQL = f"""
WITH {sql.PUBLISHERS},
earlier AS (
    SELECT pub_omid, list_sort(list(DISTINCT literal)) AS was FROM stored_publishers GROUP BY 1
),
present AS (SELECT pub_omid, list_sort(list(DISTINCT literal)) AS now FROM publishers GROUP BY 1)
SELECT pub_omid,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'renamed' END
           AS change_kind,
       coalesce(was, []) AS old_names, coalesce(now, []) AS new_names
FROM earlier FULL JOIN present USING (pub_omid)
WHERE pub_omid IS NOT NULL AND was IS DISTINCT FROM now
"""
