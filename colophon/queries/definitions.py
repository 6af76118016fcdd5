"""DuckDB expressions and CTEs shared by the reference SQL queries."""

import unicodedata

from colophon.functions.scripts import CJK_RANGES, build_character_class

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
ID_BLOCK = r"\[[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]+:[^\]]+\]"
ENTRY_ID = f"nullif(regexp_extract(id, 'omid:([^{WHITESPACE_CHARS}]+)', 1), '')"
IS_CJK = f"regexp_matches(literal, '{build_character_class(CJK_RANGES)}')"
BANDS = """
bands(similarity_range, low, high) AS (
    VALUES ('[0.75, 0.85)', 0.75::DOUBLE, 0.85::DOUBLE), ('[0.85, 0.9)', 0.85, 0.9),
           ('[0.9, 1.01)', 0.9, 1.01)
)"""
IN_BAND = "similarity >= low AND similarity < high"


def words(name: str) -> str:
    """Return SQL that tokenizes a name into lowercase ASCII alphanumeric words."""
    return f"regexp_extract_all(regexp_replace(lower({name}), '[^a-z0-9 ]', '', 'g'), '[^ ]+')"


def crossref_list_sql(id_block: str, extra_delimiters: str = "") -> str:
    """Return SQL that extracts and concatenates the Crossref ids of an identifier block."""
    pattern = rf"crossref:([^\]{WHITESPACE_CHARS}{extra_delimiters}]+)"
    return f"nullif(array_to_string(regexp_extract_all({id_block}, '{pattern}', 1), '; '), '')"


def _build_nfkd_mapping() -> str:
    """List each decomposable character followed by its NFKD form, since DuckDB lacks NFKD."""
    # Hangul syllables are decomposed in SQL; only some Python versions would list them here.
    code_points = [*range(0xAC00), *range(0xD7A4, 0x30000)]
    characters = filter(unicodedata.decomposition, map(chr, code_points))
    items = (char + unicodedata.normalize("NFKD", char) for char in characters)
    return "\t".join(items).replace("'", "''")


_DECOMPOSITIONS = f"""
decompositions(symbol, parts) AS (
    SELECT item[1], item[2:]
    FROM (SELECT unnest(string_split('{_build_nfkd_mapping()}', chr(9))) AS item)
    UNION ALL
    SELECT chr(44032 + n), chr(4352 + n // 588) || chr(4449 + n % 588 // 28)
                           || CASE WHEN n % 28 > 0 THEN chr(4519 + n % 28) ELSE '' END
    FROM (SELECT range::INT AS n FROM range(11172)) AS hangul_syllables
)"""


def parse_entries_sql(entries_query: str) -> str:
    """Return CTEs ending in ``parsed``, which adds the name and identifiers of each ``entry``."""
    return rf"""{_DECOMPOSITIONS},
bare AS (
    SELECT *, trim(regexp_replace(entry, '{ID_BLOCK}', ''), ' [];') AS bare_name,
           regexp_extract(entry, '{ID_BLOCK}') AS id_block
    FROM ({entries_query})
),
normalized AS (
    SELECT bare_name, string_agg(coalesce(parts, bare_name[place]), '' ORDER BY place) AS nfkd
    FROM (SELECT bare_name, unnest(range(1, length(bare_name) + 1)) AS place
          FROM (SELECT DISTINCT bare_name FROM bare))
    LEFT JOIN decompositions ON symbol = bare_name[place]
    GROUP BY bare_name
),
parsed AS (
    SELECT bare.*, coalesce(nfkd, bare_name) AS literal,
           nullif(regexp_extract(id_block, 'omid:([^\]{WHITESPACE_CHARS}]+)', 1), '') AS pub_omid,
           {crossref_list_sql("id_block")} AS pub_cr
    FROM bare LEFT JOIN normalized USING (bare_name)
)"""


PARSED_RECORDS = parse_entries_sql(
    f"SELECT *, {ENTRY_ID} AS entry_id, string_split(publisher, '; ')[1] AS entry FROM dump_records"
)
PUBLISHERS = f"""{PARSED_RECORDS},
publishers AS (
    SELECT min(entry_id) AS entry_id, literal, pub_omid, pub_cr
    FROM parsed WHERE publisher IS NOT NULL GROUP BY literal, pub_omid, pub_cr
)"""
DISTINCT_NAMES = f"""{PUBLISHERS},
distinct_names AS (
    SELECT * FROM publishers WHERE NOT {IS_CJK}
    QUALIFY row_number() OVER (
        PARTITION BY literal ORDER BY entry_id NULLS LAST, pub_omid NULLS FIRST, pub_cr NULLS FIRST
    ) = 1
)"""
NAME_IDENTIFIERS = """
held AS (
    SELECT literal, 'omid' AS scheme, pub_omid AS identifier
    FROM stored_publishers WHERE pub_omid IS NOT NULL
    UNION
    SELECT * FROM (
        SELECT literal, 'crossref', unnest(string_split(pub_cr, '; ')) AS piece
        FROM stored_publishers
    ) WHERE piece <> ''
)"""


def similarity_sql(names_query: str, corpus: str = "true") -> str:
    """Return CTEs for TF-IDF ``weights``, cosine ``scores`` and best-match ``picks`` per ``block``.

    Only names that satisfy the ``corpus`` predicate contribute to the IDF and are match candidates.
    """
    return f"""
names AS (SELECT *, {corpus} AS in_corpus FROM ({names_query})),
counts AS (
    SELECT block, literal, in_corpus, substr(word, place, 3) AS gram, count(*) AS gram_count
    FROM (SELECT *, unnest(range(1, length(word) - 1)) AS place
          FROM (SELECT block, literal, in_corpus, unnest({words("literal")}) AS word FROM names))
    GROUP BY ALL
),
unscaled AS (
    SELECT *, gram_count * (1 + ln((1 + block_size) / (1 + doc_freq))) AS value
    FROM (SELECT *, count(*) FILTER (in_corpus) OVER (PARTITION BY block, gram) AS doc_freq
          FROM counts)
    JOIN (SELECT block, count(*) FILTER (in_corpus) AS block_size FROM names GROUP BY block)
    USING (block)
),
weights AS (
    SELECT *, value / sqrt(sum(value * value) OVER (PARTITION BY literal)) AS weight FROM unscaled
),
scores AS (
    SELECT a.block, a.literal AS name_from, b.literal AS name_to,
           round(sum(a.weight * b.weight) * 1e9)::BIGINT AS billionths,
           (billionths + 499999 + billionths // 1000000 % 2) // 1000000 / 1000 AS similarity
    FROM weights a JOIN weights b ON a.block = b.block AND a.gram = b.gram
    WHERE a.literal <> b.literal AND b.in_corpus
    GROUP BY 1, 2, 3
),
picks AS (
    SELECT * FROM scores
    QUALIFY row_number() OVER (PARTITION BY name_from ORDER BY billionths DESC, name_to) = 1
)"""


def connected_components_sql(edges_query: str) -> str:
    """Return CTEs ending in ``grouped``, mapping nodes to components. Requires WITH RECURSIVE."""
    return f"""
links(one, other) AS ({edges_query}),
steps AS (SELECT one, other FROM links UNION SELECT other, one FROM links),
reached(literal, origin) AS (
    SELECT one, one FROM steps GROUP BY one HAVING one <= min(other)
    UNION
    SELECT other, origin FROM reached JOIN steps ON one = literal WHERE origin < other
),
grouped AS (
    SELECT literal, group_name, count(*) OVER (PARTITION BY group_name) AS group_size
    FROM (SELECT literal, min(origin) AS group_name FROM reached GROUP BY literal)
)"""
