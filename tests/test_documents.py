from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sparkloom.operators import documents as D
from sparkloom.operators import updates as U
from sparkloom.plans import documents as P
from sparkloom.sources.tables import SCHEMAS
from tests.conftest import assert_matches_sql, data_dir

CASES = [(n, getattr(P, n), getattr(P, n.upper() + "_SQL")) for n in [
    "people_load", "people_load_rejected", "people_insert", "people_award_since", "people_award_same_element",
    "people_few_awards_or_contrib", "people_find_by_name", "award_givers_distinct",
    "people_min_awards_in_year", "people_top_by_id", "people_id_extremes",
    "people_first_award_by", "award_counts", "award_year_counts", "people_ids_by_birth_year", "people_field_exists",
    "people_add_contrib", "people_set_comments", "people_shared_contribs", "people_unset_death",
    "people_pull_award_year", "people_set_first_award_year", "people_merge_contribs"]]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), sql, base)


def _docs(spark):
    # invented people: both id kinds, a text year, a leading space, two awards in one year,
    # and a document with neither birth nor awards
    def aw(award, year, by, text=None):
        return (award, year, text, by)
    rows = [
        (1, 1, None, ("ann", "lee", None), None, datetime(1950, 1, 1), None, ["Orm", "Kel"],
         [aw("Quarrin Award", 1970, "Guild of Computing"), aw("Arden Medal", 1980, "Guild of Computing")]),
        (2, None, "5f0000000000000000000002", ("bo", "kay", None), None, datetime(1960, 1, 1),
         datetime(2000, 1, 1), [" Orm"], [aw("Quarrin Award", 2001, "Board"), aw("X", 2001, "Board")]),
        (3, 7, None, ("cy", "ma", None), None, None, None, None, None),
        (4, 3, None, ("ann", "lee", None), None, datetime(1950, 6, 1), None, ["Kel", "Zed"],
         [aw("Y", None, "Guild of Computing", "2011"), aw("Z", 2011, "Board")]),
    ]
    return spark.createDataFrame(rows, SCHEMAS["people"])


def _seqs(df):
    return sorted(r.seq for r in df.collect())


def test_predicates(spark):
    d = _docs(spark)
    assert _seqs(D.award_since(d)) == [1, 2]
    assert _seqs(D.award_same_element(d)) == [2]
    assert _seqs(D.few_awards_or_contrib(d)) == [1, 2, 3, 4]
    assert _seqs(D.min_awards_in_year(d, 2001, 2)) == [2]
    assert _seqs(D.top_by_id(d)) == [2]
    ext = {r.which: r.seq for r in D.id_extremes(d).collect()}
    assert ext == {"max": 2, "min": 1}
    assert _seqs(D.first_award_by(d, "Guild of Computing")) == [1]


def test_updates(spark):
    d = _docs(spark)
    added = {r.seq: r.contribs for r in U.add_to_set(d, "Brask").collect()}
    assert added[1] == ["Orm", "Kel", "Brask"] and added[4] == ["Kel", "Zed"]
    again = {r.seq: r.contribs for r in U.add_to_set(U.add_to_set(d, "Brask"), "Brask").collect()}
    assert again == added
    pulled = {r.seq: r.awards for r in U.pull_awards(d, 2011).collect()}
    assert [a.award for a in pulled[4]] == ["Y"] and pulled[3] is None
    fixed = {r.seq: r.awards for r in U.set_first_award_year(d, "Guild of Computing", 1965).collect()}
    assert fixed[1][0].year == 1965 and fixed[1][1].year == 1980 and fixed[4][0].year is None
    merged = {r.seq: r.contribs for r in U.merge_contribs(d).collect()}
    assert merged[3] == ["Orm", "Kel"]  # source 1 -> target 3 (numeric ids), target had none
    merged2 = {r.seq: r.contribs for r in U.merge_contribs(d, 1, 4).collect()}
    assert merged2[4] == ["Kel", "Zed", "Orm"]


def test_insert_keeps_existing(spark):
    d = _docs(spark)
    new = spark.createDataFrame(
        [(10, 7, None, ("dup", "x", None), None, None, None, None, None),
         (11, 8, None, ("new", "x", None), None, None, None, None, None),
         (12, 8, None, ("new2", "x", None), None, None, None, None, None)], SCHEMAS["people"])
    out = U.insert(d, new)
    assert _seqs(out) == [1, 2, 3, 4, 11]
    assert _seqs(U.insert(out, new)) == [1, 2, 3, 4, 11]


def test_session_runs(spark):
    base = data_dir("sf0.001")
    out = P.people_update_session(spark, base)
    assert "death" not in out.columns and "comments" in out.columns
    assert out.count() == out.select("seq").distinct().count()


def test_merge_is_idempotent(spark):
    d = _docs(spark)
    once = U.merge_contribs(d, 1, 4)
    twice = U.merge_contribs(once, 1, 4)
    assert sorted((r.seq, r.contribs) for r in once.select("seq", "contribs").collect()) == \
        sorted((r.seq, r.contribs) for r in twice.select("seq", "contribs").collect())


def test_stored_collections_round_trip(spark, tmp_path):
    base = data_dir("odd")
    stored = P.load_people(spark, base, str(tmp_path / "people"), str(tmp_path / "rejected"))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert stored.count() + rejected.count() == spark.read.parquet(f"{base}/people.parquet").count()
    assert stored.schema == P.people_load(spark, base).schema
    first = P.store_award_counts(spark, base, str(tmp_path / "awards")).count()
    again = P.store_award_counts(spark, base, str(tmp_path / "awards")).count()
    assert first == again == P.award_counts(spark, base).count()


def test_generic_document_operators(spark):
    d = _docs(spark)
    assert _seqs(D.doc_field_exists(d, "awards", 1)) == [1, 2, 4]
    counts = {r.award: r.n for r in D.doc_element_counts(d, "awards", "award").collect()}
    assert counts["Quarrin Award"] == 2
    named_ann = F.col("name.first") == "ann"
    multi = {r.seq: r.contribs for r in U.doc_add_to_set(d, named_ann, "contribs", "Q", multi=True).collect()}
    assert multi[1][-1] == "Q" and multi[4][-1] == "Q" and multi[3] is None
    single = {r.seq: r.contribs for r in U.doc_add_to_set(d, named_ann, "contribs", "Q").collect()}
    assert single[1][-1] == "Q" and single[4] == ["Kel", "Zed"]
    pulled = {r.seq: r.contribs for r in U.doc_pull(d, "contribs", lambda c: c == "Kel").collect()}
    assert pulled[1] == ["Orm"] and pulled[3] is None


def test_birth_year_ignores_session_time_zone(spark):
    base = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        shifted = sorted((r.year, r.num_ids) for r in P.people_ids_by_birth_year(spark, base).collect()
                         if r.year is not None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = sorted((r.year, r.num_ids) for r in P.people_ids_by_birth_year(spark, base).collect()
                 if r.year is not None)
    assert shifted == utc


def _replay_session(people, new):
    """The document session replayed on plain Python records, step by step."""
    def key(d):
        return (d["id_num"] is not None, str(d["id_num"]) if d["id_num"] is not None else d["id_oid"])

    one_id = [d for d in people if (d["id_num"] is None) != (d["id_oid"] is None)]
    seen = {}
    for d in people:
        if d["id_num"] is not None or d["id_oid"] is not None:
            seen[key(d)] = seen.get(key(d), 0) + 1
    coll = [d for d in one_id if seen[key(d)] == 1]
    taken = {key(d) for d in coll}
    fresh = {}
    for d in sorted(new, key=lambda d: d["seq"]):
        if key(d) not in taken and key(d) not in fresh:
            fresh[key(d)] = d
    coll = coll + list(fresh.values())

    def first_named(c):
        top = min(c, key=lambda d: d["seq"])["name"]
        return min(d["seq"] for d in c if d["name"]["first"] == top["first"]
                   and d["name"]["last"] == top["last"])

    target = first_named(coll)
    for d in coll:
        if d["seq"] == target:
            old = list(d["contribs"] or [])
            d["contribs"] = old if P.NEW_CONTRIB in old else old + [P.NEW_CONTRIB]
    target = first_named(coll)
    for d in coll:
        d["comments"] = list(P.COMMENTS) if d["seq"] == target else None
        d.pop("death")
        if d["awards"] is not None:
            d["awards"] = [a for a in d["awards"] if a["year"] != P.PULL_YEAR]
    givers = [d["id_num"] for d in coll if d["id_num"] is not None
              and any(a["by"] == P.GIVER for a in d["awards"] or [])]
    if givers:
        for d in coll:
            if d["id_num"] == min(givers):
                for a in d["awards"]:
                    if a["by"] == P.GIVER:
                        a["year"], a["year_text"] = P.FIXED_YEAR, None
                        break
    numeric = sorted((d for d in coll if d["id_num"] is not None), key=lambda d: d["seq"])[:2]
    if len(numeric) == 2 and numeric[0]["contribs"] is not None:
        tgt = numeric[1]
        old = list(tgt["contribs"] or [])
        for c in numeric[0]["contribs"]:
            if c not in old:
                old.append(c)
        tgt["contribs"] = old
    return coll


def _as_records(df):
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_session_matches_replay(spark, scale):
    from sparkloom.sources.tables import read_table
    base = data_dir(scale)
    people = _as_records(read_table(spark, base, "people"))
    new = _as_records(read_table(spark, base, "people_new"))
    want = {d["seq"]: d for d in _replay_session(people, new)}
    got = {d["seq"]: d for d in _as_records(P.people_update_session(spark, base))}
    assert got.keys() == want.keys()
    for seq, d in got.items():
        assert d == want[seq], seq


def test_insert_appends_to_stored_collection(spark, tmp_path):
    from sparkloom.sources.tables import read_table
    base = data_dir("odd")
    folder = str(tmp_path / "people")
    P.load_people(spark, base, folder, str(tmp_path / "rejected"))
    before = spark.read.parquet(folder).count()
    new = read_table(spark, base, "people_new")
    inserted = P.insert_into_collection(spark, folder, new).count()
    after = spark.read.parquet(folder)
    assert after.count() == before + inserted and inserted > 0
    assert after.count() == after.select("seq").distinct().count()
    assert P.insert_into_collection(spark, folder, new).count() == 0
    assert spark.read.parquet(folder).count() == before + inserted


def test_session_and_shared_contribs_are_stored(spark, tmp_path):
    base = data_dir("sf0.001")
    stored = P.run_update_session(spark, base, str(tmp_path / "final"))
    assert stored.count() == P.people_update_session(spark, base).count()
    shared = P.store_shared_contribs(spark, base, str(tmp_path / "shared"))
    assert shared.count() == P.people_shared_contribs(spark, base).count()


def test_scan_documents_extended_json(spark, tmp_path):
    from sparkloom.sources.documents import scan_documents
    # made-up documents: a numeric id, an object id, a text year, a leading space,
    # a missing awards array and an empty one
    lines = [
        '{"_id": 1, "name": {"first": "Ann", "last": "Lee"}, "birth": {"$date": "1950-01-01T00:00:00Z"},'
        ' "contribs": ["Orm"], "awards": [{"award": "X", "year": 1970, "by": "G"},'
        ' {"award": "Y", "year": "2011", "by": "H"}]}',
        '{"_id": {"$oid": "5f0000000000000000000002"}, "name": {"first": " Bo", "last": "Kay"},'
        ' "title": "Dr", "death": "2000-01-01T00:00:00Z"}',
        '{"_id": 3, "name": {"first": "Cy", "last": "Ma"}, "awards": []}',
    ]
    (tmp_path / "people.json").write_text("\n".join(lines) + "\n")
    df = scan_documents(spark, str(tmp_path))
    assert [f.dataType.simpleString() for f in df.schema.fields] == \
        [f.dataType.simpleString() for f in SCHEMAS["people"].fields]
    rows = {r.id_num or r.id_oid: r for r in df.collect()}
    ann = rows[1]
    assert ann.birth == datetime(1950, 1, 1) and ann.contribs == ["Orm"]
    assert [(a.year, a.year_text) for a in ann.awards] == [(1970, None), (None, "2011")]
    bo = rows["5f0000000000000000000002"]
    assert bo.id_num is None and bo.name.first == " Bo" and bo.awards is None
    assert bo.death == datetime(2000, 1, 1)
    assert rows[3].awards == [] and rows[3].contribs is None


def test_unset_nested_and_conditional(spark):
    d = _docs(spark)
    no_aka = U.unset_field(d, "name.aka")
    assert no_aka.schema["name"].dataType.fieldNames() == ["first", "last"]
    cond = U.unset_field(d, "death", F.col("seq") == 2)
    assert all(r.death is None for r in cond.collect())
    kept = U.unset_field(d, "birth", F.col("seq") == 1)
    assert {r.seq: r.birth is None for r in kept.collect()} == {1: True, 2: False, 3: True, 4: False}
