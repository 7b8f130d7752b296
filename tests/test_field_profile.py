"""The field profile of JSON-lines files, against hand-made documents."""

from sparkloom.sources.field_profile import profile_fields

# Documents made up for this test, two of them damaged on purpose.
LINES = ['{"a": 1, "b": {"c": [1, "x", null, [true]]}}', '{"a": "1", "b": {}}', '{"a": 2.5, "b": null}',
         '{"a": 1', '[1]', '{"a": NaN}', '', '{}']


def test_profile_counts_values_and_documents(spark, tmp_path):
    (tmp_path / "one.json").write_text("\n".join(LINES))
    profile, refused = profile_fields(spark, str(tmp_path))
    got = {(r.path, r.type): (r.num_values, r.num_documents, r.share) for r in profile.collect()}
    assert got == {
        ("a", "number"): (2, 2, 0.5), ("a", "string"): (1, 1, 0.25),
        ("b", "object"): (2, 2, 0.5), ("b", "null"): (1, 1, 0.25), ("b.c", "array"): (1, 1, 0.25),
        ("b.c[]", "number"): (1, 1, 0.25), ("b.c[]", "string"): (1, 1, 0.25), ("b.c[]", "null"): (1, 1, 0.25),
        ("b.c[]", "array"): (1, 1, 0.25), ("b.c[][]", "boolean"): (1, 1, 0.25)}
    assert {r.line for r in refused.collect()} == {'{"a": 1', '[1]', '{"a": NaN}'}


def test_order_of_lines_and_fields_changes_nothing(spark, tmp_path):
    for name, lines in {"x": ['{"a": [1, 2], "b": 3}', '{"a": 4}'], "y": ['{"a": 4}', '{"b": 3, "a": [2, 1]}']}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part").write_text("\n".join(lines))
    first, second = (sorted(profile_fields(spark, str(tmp_path / name))[0].collect()) for name in "xy")
    assert first == second


def test_no_documents(spark, tmp_path):
    (tmp_path / "part").write_text("\n")
    profile, refused = profile_fields(spark, str(tmp_path))
    assert profile.count() == refused.count() == 0
