"""Person-document jobs over ``people`` and ``people_new``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators import documents as D
from sparkloom.operators import updates as U
from sparkloom.session import cut_lineage
from sparkloom.sources.sinks import sink_table
from sparkloom.sources.tables import read_table

AWARD = "Quarrin Award"
SINCE_YEAR = 1976
FEW_AWARDS = 3
CONTRIB = "Orm"
AWARD_YEAR = 2001
GIVER = "Guild of Computing"
NEW_CONTRIB = "Brask Script"
COMMENTS = ["taught at three schools", "kept a field notebook", "lived by the coast"]
PULL_YEAR = 2011
FIXED_YEAR = 1965

_IDS = "seq, id_num, id_oid"
_FIRST = "(SELECT name.first FROM people ORDER BY seq LIMIT 1)"
_LAST = "(SELECT name.last FROM people ORDER BY seq LIMIT 1)"
_TARGET = f"(SELECT min(seq) FROM people WHERE name.first = {_FIRST} AND name.last = {_LAST})"

_KEY = "(id_num IS NOT NULL), coalesce(CAST(id_num AS VARCHAR), id_oid)"

PEOPLE_LOAD_SQL = f"""
WITH ok AS (SELECT {_KEY} FROM people WHERE (id_num IS NOT NULL OR id_oid IS NOT NULL) GROUP BY ALL HAVING count(*) = 1)
SELECT * FROM people WHERE (id_num IS NULL) <> (id_oid IS NULL) AND ({_KEY}) IN (SELECT * FROM ok)"""

PEOPLE_INSERT_SQL = """
WITH fresh AS (SELECT * FROM people_new n WHERE coalesce(CAST(n.id_num AS VARCHAR), n.id_oid) IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM people p WHERE (p.id_num IS NOT NULL) = (n.id_num IS NOT NULL)
      AND coalesce(CAST(p.id_num AS VARCHAR), p.id_oid) = coalesce(CAST(n.id_num AS VARCHAR), n.id_oid))),
firsts AS (SELECT * FROM fresh QUALIFY row_number() OVER (
    PARTITION BY (id_num IS NOT NULL), coalesce(CAST(id_num AS VARCHAR), id_oid) ORDER BY seq) = 1)
SELECT * FROM people UNION ALL SELECT * FROM firsts
UNION ALL SELECT * FROM people_new n WHERE id_num IS NULL AND id_oid IS NULL AND NOT EXISTS (
    SELECT 1 FROM people p WHERE p IS NOT DISTINCT FROM n)"""

PEOPLE_AWARD_SINCE_SQL = f"""SELECT {_IDS} FROM people
WHERE len(list_filter(awards, lambda a: a.award = '{AWARD}')) > 0
  AND len(list_filter(awards, lambda a: a.year >= {SINCE_YEAR})) > 0"""

PEOPLE_AWARD_SAME_ELEMENT_SQL = f"""SELECT {_IDS} FROM people
WHERE len(list_filter(awards, lambda a: a.award = '{AWARD}' AND a.year >= {SINCE_YEAR})) > 0"""

PEOPLE_FEW_AWARDS_OR_CONTRIB_SQL = f"""SELECT {_IDS} FROM people
WHERE coalesce(len(awards), 0) < {FEW_AWARDS} OR coalesce(list_contains(contribs, '{CONTRIB}'), false)"""

PEOPLE_FIND_BY_NAME_SQL = f"""SELECT seq, name, contribs FROM people
WHERE name.first = {_FIRST} AND name.last = {_LAST}"""

AWARD_GIVERS_DISTINCT_SQL = """SELECT DISTINCT a.by AS "by"
FROM (SELECT unnest(awards) AS a FROM people) WHERE a.by IS NOT NULL"""

PEOPLE_MIN_AWARDS_IN_YEAR_SQL = f"""SELECT seq, name.first AS first, name.last AS last FROM people
WHERE len(list_filter(awards, lambda a: a.year = {AWARD_YEAR})) >= 2"""

_ORDER_DESC = "(id_num IS NULL) DESC, id_num DESC, id_oid DESC"
_ORDER_ASC = "(id_num IS NULL), id_num, id_oid"
_HAS_ID = "(id_num IS NOT NULL OR id_oid IS NOT NULL)"

PEOPLE_TOP_BY_ID_SQL = f"""SELECT {_IDS} FROM people WHERE {_HAS_ID}
ORDER BY {_ORDER_DESC} LIMIT 1"""

PEOPLE_ID_EXTREMES_SQL = f"""
(SELECT 'max' AS which, {_IDS} FROM people WHERE {_HAS_ID} ORDER BY {_ORDER_DESC} LIMIT 1)
UNION ALL
(SELECT 'min' AS which, {_IDS} FROM people WHERE {_HAS_ID} ORDER BY {_ORDER_ASC} LIMIT 1)"""

PEOPLE_FIRST_AWARD_BY_SQL = f"""SELECT {_IDS}, name.first AS first, name.last AS last FROM people
WHERE len(list_filter(awards, lambda a: a.by = '{GIVER}')) > 0 ORDER BY seq LIMIT 1"""

AWARD_COUNTS_SQL = """SELECT a.award AS award, count(*) AS n
FROM (SELECT unnest(awards) AS a FROM people) GROUP BY 1"""

AWARD_YEAR_COUNTS_SQL = """
SELECT coalesce(a.year, TRY_CAST(a.year_text AS INTEGER)) AS year, count(a.year) AS numeric,
       count(*) FILTER (WHERE a.year IS NULL AND a.year_text IS NOT NULL) AS text
FROM (SELECT unnest(awards) AS a FROM people) GROUP BY 1"""

PEOPLE_IDS_BY_BIRTH_YEAR_SQL = f"""
SELECT CAST(year(birth) AS INTEGER) AS year,
       count(*) FILTER (WHERE {_HAS_ID}) AS num_ids,
       coalesce(list(coalesce(CAST(id_num AS VARCHAR), id_oid) ORDER BY {_ORDER_ASC})
                FILTER (WHERE {_HAS_ID}), []) AS ids
FROM people GROUP BY 1"""

PEOPLE_FIELD_EXISTS_SQL = f"SELECT {_IDS} FROM people WHERE death IS NOT NULL"

PEOPLE_ADD_CONTRIB_SQL = f"""
SELECT seq, CASE WHEN seq = {_TARGET} THEN
  CASE WHEN list_contains(coalesce(contribs, []), '{NEW_CONTRIB}') THEN coalesce(contribs, [])
       ELSE list_append(coalesce(contribs, CAST([] AS VARCHAR[])), '{NEW_CONTRIB}') END
  ELSE contribs END AS contribs
FROM people"""

PEOPLE_SET_COMMENTS_SQL = f"""
SELECT seq, CASE WHEN seq = {_TARGET} THEN {COMMENTS!r} END AS comments FROM people"""

PEOPLE_SHARED_CONTRIBS_SQL = f"""
WITH chosen AS (SELECT contribs FROM people WHERE name.first = {_FIRST} ORDER BY seq LIMIT 1),
vals AS (SELECT DISTINCT unnest(contribs) AS c FROM chosen),
holders AS (SELECT DISTINCT seq, unnest(contribs) AS c FROM people)
SELECT v.c AS contribution, count(*) AS num_people, list(h.seq ORDER BY h.seq) AS people
FROM vals v JOIN holders h ON h.c = v.c GROUP BY v.c"""

PEOPLE_UNSET_DEATH_SQL = """
SELECT seq, id_num, id_oid, name, title, birth, contribs, awards FROM people"""

PEOPLE_PULL_AWARD_YEAR_SQL = f"""
SELECT seq, list_filter(awards, lambda a: NOT coalesce(a.year = {PULL_YEAR}, false)) AS awards
FROM people"""

PEOPLE_SET_FIRST_AWARD_YEAR_SQL = f"""
WITH t AS (SELECT min(id_num) AS id FROM people
           WHERE len(list_filter(awards, lambda a: a.by = '{GIVER}')) > 0),
p AS (SELECT seq, id_num, awards,
             list_position(list_transform(awards, lambda a: coalesce(a.by = '{GIVER}', false)), true)
               AS pos FROM people)
SELECT seq, CASE WHEN id_num = (SELECT id FROM t) AND pos > 0 THEN
  list_transform(awards, lambda a, i: CASE WHEN i = pos THEN
    struct_pack(award := a.award, year := CAST({FIXED_YEAR} AS INTEGER),
                year_text := CAST(NULL AS VARCHAR), by := a.by) ELSE a END)
  ELSE awards END AS awards
FROM p"""

PEOPLE_MERGE_CONTRIBS_SQL = """
WITH two AS (SELECT seq, contribs FROM people WHERE id_num IS NOT NULL ORDER BY seq LIMIT 2),
plan AS (SELECT arg_min(contribs, seq) AS src, max(seq) AS tgt FROM two HAVING count(*) = 2),
p AS (SELECT p.seq, p.contribs, plan.src, plan.tgt,
             coalesce(p.contribs, CAST([] AS VARCHAR[])) AS old
      FROM people p LEFT JOIN plan ON p.seq = plan.tgt)
SELECT seq, CASE WHEN tgt IS NOT NULL AND src IS NOT NULL THEN
  list_concat(old, list_filter(src, lambda e, i: NOT list_contains(old, e)
                                            AND list_position(src, e) = i))
  ELSE contribs END AS contribs
FROM p"""


def _people(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "people")


def people_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose id is set once and shared with no other document."""
    accepted, _ = U.validate_ids(_people(spark, base_dir))
    return accepted


PEOPLE_LOAD_REJECTED_SQL = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY {_KEY}) AS n FROM people)
SELECT seq, id_num, id_oid, name, title, birth, death, contribs, awards,
       CASE WHEN id_num IS NOT NULL AND id_oid IS NOT NULL THEN 'both ids set'
            WHEN id_num IS NULL AND id_oid IS NULL THEN 'no id'
            WHEN n > 1 THEN 'duplicate id' END AS reason
FROM counted WHERE reason IS NOT NULL"""


def people_load_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents refused on load, with the reason."""
    _, rejected = U.validate_ids(_people(spark, base_dir))
    return rejected


def load_people(spark: SparkSession, base_dir: str, table_dir: str, rejected_dir: str) -> DataFrame:
    """Store accepted documents as a collection and rejected ones with their reason."""
    accepted, rejected = U.validate_ids(_people(spark, base_dir))
    sink_table(accepted, table_dir)
    sink_table(rejected, rejected_dir)
    return accepted.sparkSession.read.parquet(table_dir)


def people_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection with new documents whose id is not yet taken."""
    return U.insert(_people(spark, base_dir), read_table(spark, base_dir, "people_new"))


def insert_into_collection(spark: SparkSession, collection_dir: str, new: DataFrame) -> DataFrame:
    """Append to a stored collection the new documents whose id it does not hold.

    Only the inserted rows are written (an append), so the stored files
    are never rewritten; running it again with the same documents appends
    nothing. Returns the inserted rows as written.
    """
    stored = spark.read.parquet(collection_dir)
    inserted = cut_lineage(U.not_yet_stored(stored, new))
    sink_table(inserted, collection_dir, mode="append")
    return inserted


def people_award_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of people holding the award and some award from the year on, maybe another one."""
    return D.award_since(_people(spark, base_dir), AWARD, SINCE_YEAR).select(*D.ID_COLS)


def people_award_same_element(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of people holding the award in or after the year, on one element."""
    return D.award_same_element(_people(spark, base_dir), AWARD, SINCE_YEAR).select(*D.ID_COLS)


def people_few_awards_or_contrib(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of people with fewer than three awards or who list the contribution."""
    return D.few_awards_or_contrib(_people(spark, base_dir), FEW_AWARDS, CONTRIB).select(*D.ID_COLS)


def people_find_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name and contributions of the people named like the first-loaded document."""
    return D.find_by_name(_people(spark, base_dir))


def award_givers_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct award-giving bodies over all award elements."""
    return D.award_givers(_people(spark, base_dir))


def people_min_awards_in_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names of people with at least two awards in the year."""
    return D.min_awards_in_year(_people(spark, base_dir), AWARD_YEAR, 2) \
        .select("seq", F.col("name.first").alias("first"), F.col("name.last").alias("last"))


def people_top_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document with the largest id (object ids above numbers)."""
    return D.top_by_id(_people(spark, base_dir), 1).select(*D.ID_COLS)


def people_id_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents with the largest and the smallest id."""
    return D.id_extremes(_people(spark, base_dir))


def people_first_award_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first-loaded document holding an award from the body."""
    return D.first_award_by(_people(spark, base_dir), GIVER).select(
        *D.ID_COLS, F.col("name.first").alias("first"), F.col("name.last").alias("last"))


def award_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Award elements per award name."""
    return D.award_counts(_people(spark, base_dir))


def store_award_counts(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Store the award counts as a collection, replacing any earlier one."""
    sink_table(award_counts(spark, base_dir), out_dir, mode="overwrite")
    return spark.read.parquet(out_dir)


def award_year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Award elements per year, numeric and text years counted apart."""
    return D.award_year_counts(_people(spark, base_dir))


def people_ids_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document ids, in id order, per UTC birth year."""
    return D.ids_by_birth_year(_people(spark, base_dir))


def people_field_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the documents that carry a death date."""
    return D.field_exists(_people(spark, base_dir), "death").select(*D.ID_COLS)


# One update each: what it changes in the whole collection.
UPDATES = {
    "add_contrib": lambda docs: U.add_to_set(docs, NEW_CONTRIB),
    "set_comments": lambda docs: U.set_field(docs, "comments", F.array(*[F.lit(c) for c in COMMENTS])),
    "unset_death": lambda docs: U.unset_field(docs, "death"),
    "pull_award_year": lambda docs: U.pull_awards(docs, PULL_YEAR),
    "set_first_award_year": lambda docs: U.set_first_award_year(docs, GIVER, FIXED_YEAR),
    "merge_contribs": lambda docs: U.merge_contribs(docs),
}


def store_updated(spark: SparkSession, base_dir: str, update: str, out_dir: str) -> DataFrame:
    """Apply one of ``UPDATES`` and store the whole new collection (fails if it exists)."""
    sink_table(UPDATES[update](_people(spark, base_dir)), out_dir, mode="errorifexists")
    return spark.read.parquet(out_dir)


def people_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection after merging the arriving documents into it."""
    return U.upsert(_people(spark, base_dir), read_table(spark, base_dir, "people_new"))


def store_people_upsert(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Store the merged collection (fails if it exists)."""
    sink_table(people_upsert(spark, base_dir), out_dir, mode="errorifexists")
    return spark.read.parquet(out_dir)


def people_add_contrib(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection after adding a contribution to the first person with the first-loaded name."""
    return UPDATES["add_contrib"](_people(spark, base_dir)).select("seq", "contribs")


def people_set_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection after setting comments on the first person with the first-loaded name."""
    return UPDATES["set_comments"](_people(spark, base_dir)).select("seq", "comments")


def people_shared_contribs(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each contribution of the chosen person, everyone who lists it."""
    return D.shared_contribs(_people(spark, base_dir))


def store_shared_contribs(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Store the shared-contribution lists as a new collection (fails if it exists)."""
    sink_table(people_shared_contribs(spark, base_dir), out_dir, mode="errorifexists")
    return spark.read.parquet(out_dir)


def people_unset_death(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection without the death field."""
    return UPDATES["unset_death"](_people(spark, base_dir))


def people_pull_award_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection after removing the award elements of the year."""
    return UPDATES["pull_award_year"](_people(spark, base_dir)).select("seq", "awards")


def people_set_first_award_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection after fixing the year of one document's first award from the body."""
    return UPDATES["set_first_award_year"](_people(spark, base_dir)).select("seq", "awards")


def people_merge_contribs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection after merging one person's contributions into another's."""
    return UPDATES["merge_contribs"](_people(spark, base_dir)).select("seq", "contribs")


def update_session(docs: DataFrame, new: DataFrame) -> DataFrame:
    """Load, insert, then apply each update in order, each seeing the previous result.

    Steps that first look up a target document (the first person with a
    name, a source of contributions) read the collection twice, once for
    the lookup and once for the update, so the collection is checkpointed
    before each of them and at the end: every step starts from a
    materialised state and lineage stays short. Row-wise steps (unset a
    field, pull array elements) read it once and are fused into the
    next step's plan instead of writing the whole collection again.
    """
    accepted, _ = U.validate_ids(docs)
    coll = U.insert(accepted, new)
    for name, update in UPDATES.items():
        reads_once = name in ("unset_death", "pull_award_year")
        coll = update(coll if reads_once else cut_lineage(coll))
    return cut_lineage(coll)


def people_update_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final collection after the whole document session."""
    return update_session(_people(spark, base_dir), read_table(spark, base_dir, "people_new"))


def run_update_session(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run the document session and store the final collection at ``out_dir``."""
    sink_table(people_update_session(spark, base_dir), out_dir)
    return spark.read.parquet(out_dir)


PEOPLE_CLEAN_SQL = r"""
SELECT seq, id_num, id_oid,
       CASE WHEN name IS NOT NULL THEN {'first': trim(name.first, ' '), 'last': trim(name.last, ' '), 'aka': trim(name.aka, ' ')} END AS name,
       title, birth, death,
       list_filter(list_transform(contribs, lambda v: trim(v, ' ')), lambda v, i:
           list_position(list_transform(contribs, lambda w: coalesce('=' || trim(w, ' '), '')), coalesce('=' || v, '')) = i) AS contribs,
       list_transform(awards, lambda a: CASE WHEN a.year IS NULL AND regexp_full_match(a.year_text, '[0-9]{4}')
           THEN {'award': a.award, 'year': CAST(a.year_text AS INTEGER), 'year_text': NULL, 'by': a.by} ELSE a END) AS awards
FROM people"""


def people_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection with tidy names, contributions and award years."""
    return U.clean(_people(spark, base_dir))


def store_people_clean(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Store the cleaned collection (fails if it exists)."""
    sink_table(people_clean(spark, base_dir), out_dir, mode="errorifexists")
    return spark.read.parquet(out_dir)


CONTRIBS_LISTED_TOGETHER_SQL = """
WITH listed AS (SELECT DISTINCT seq, v FROM (SELECT seq, unnest(contribs) AS v FROM people) WHERE v IS NOT NULL),
single AS (SELECT v, count(*) AS n FROM listed GROUP BY v),
pairs AS (SELECT a.v AS a, b.v AS b, count(*) AS n FROM listed a JOIN listed b ON a.seq = b.seq AND a.v < b.v GROUP BY ALL)
SELECT a AS contrib_a, b AS contrib_b, p.n AS num_people, p.n / (x.n + y.n - p.n) AS similarity
FROM pairs p JOIN single x ON x.v = a JOIN single y ON y.v = b"""


def contribs_listed_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many people list two contributions both, and how strongly the two are tied."""
    return D.listed_together(_people(spark, base_dir)).toDF("contrib_a", "contrib_b", "num_people", "similarity")
