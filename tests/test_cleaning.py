"""Cleaner steps on small hand-built records, including odd ones."""

import difflib

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from sanitas import rules
from sanitas.operators import cleaning
from sanitas.schemas import RAW_SCHEMA


def raw_row(**kw):
    base = dict(
        inspection_id="1234567", dba_name="CAFE ONE", aka_name=None, license_="1", facility_type="Restaurant",
        risk="Risk 1 (High)", address="1 N MAIN ST", city="CHICAGO", state="IL", zip="60601",
        inspection_date="2020-01-02T00:00:00.000", inspection_type="Canvass", results="Pass",
        violations="1. A - Comments: X", latitude="41.9", longitude="-87.6", location=None,
        source_file="raw-data/2024-10-01/run_1/offset_0.json", landed_at=None,
    )
    base.update(kw)
    return tuple(base[f.name] for f in RAW_SCHEMA.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_null_violations_kept_only_for_passing(spark):
    df = frame(spark, [raw_row(inspection_id="1000001", violations=None, results="Pass"),
                       raw_row(inspection_id="1000002", violations=None, results="Fail"),
                       raw_row(inspection_id="1000003", violations=None, results="Pass w/ Conditions"),
                       raw_row(inspection_id="1000004", dba_name=None)])
    got = {r[0] for r in cleaning.drop_incomplete(cleaning.drop_unused(df)).select("inspection_id").collect()}
    assert got == {"1000001", "1000003"}


def test_valid_ids(spark):
    ids = ["1234567", "123456", "X1234567", " 1234567", "1234567\n", "12345678"]
    df = frame(spark, [raw_row(inspection_id=i) for i in ids])
    assert [r[0] for r in cleaning.valid_ids(df).select("inspection_id").collect()] == ["1234567"]


def test_earliest_record_per_id_survives(spark):
    df = frame(spark, [raw_row(inspection_date="2020-01-03T00:00:00.000", dba_name="LATE"),
                       raw_row(inspection_date="2020-01-02T00:00:00.000", dba_name="EARLY"),
                       raw_row(inspection_date="2020-01-02T00:00:00.000", dba_name="EARLY")])
    out = cleaning.cleaned_core(df).collect()
    assert len(out) == 1 and out[0]["dba_name"] == "early"


def test_service_normalisation_keeps_double_space(spark):
    df = frame(spark, [raw_row(results="Pass w/ Conditions", inspection_type="License Re-Inspection",
                               dba_name="  A-B/C\tD  ")])
    r = cleaning.cleaned_core(df).collect()[0]
    assert r["results"] == "pass w  conditions"
    assert r["inspection_type"] == "license re inspection"
    assert r["dba_name"] == "a b c d"


def test_risk_map_only_matches_bare_labels(spark):
    df = frame(spark, [raw_row(inspection_id="1000001", risk="Risk 1 (High)"),
                       raw_row(inspection_id="1000002", risk="Risk 1 High")])
    got = dict(cleaning.cleaned_core(df).select("inspection_id", "risk").collect())
    assert got == {"1000001": "risk 1 (high)", "1000002": "high"}


def test_city_snapping_matches_difflib(spark):
    cities = ["CCHICAGO", "312CHICAGO", "BERWIN", "CHICAGOCHICAGO", "chicago hts", "CHCAGO", "EVANSTON", "",
              "Chicago\t"]
    df = frame(spark, [raw_row(inspection_id=f"10000{i:02d}", city=c) for i, c in enumerate(cities)])
    got = dict(cleaning.cleaned_core(df).select("inspection_id", "city").collect())
    for i, c in enumerate(cities):
        norm = c.lower().strip()
        m = difflib.get_close_matches(norm, rules.CITY_OPTIONS, n=1, cutoff=0.8) if norm else []
        assert got[f"10000{i:02d}"] == (m[0] if m else norm)


def test_unmatched_city_is_trimmed_after_its_hyphen_is_gone(spark):
    df = frame(spark, [raw_row(inspection_id="1000001", city="OAK PARK-"), raw_row(inspection_id="1000002", city="-Chicago/")])
    got = dict(cleaning.cleaned_core(df).select("inspection_id", "city").collect())
    assert got == {"1000001": "oak park", "1000002": "chicago"}


def test_zip_rules(spark):
    zips = [" 606 ", "606141", "", "60601.0", "6060", "ABCDE"]
    df = frame(spark, [raw_row(inspection_id=f"10000{i:02d}", zip=z) for i, z in enumerate(zips)])
    got = dict(cleaning.cleaned_core(df).select("inspection_id", "zip").collect())
    assert got == {"1000000": "00606", "1000002": "00000", "1000004": "06060", "1000005": "ABCDE"}


def test_coordinates(spark):
    lat = ["NaN", "n/a", "", "41.123456789", "0"]
    df = frame(spark, [raw_row(inspection_id=f"10000{i:02d}", latitude=v) for i, v in enumerate(lat)])
    got = {r[0]: r[1] for r in cleaning.cleaned_core(df).select("inspection_id", "latitude").collect()}
    assert set(got) == {"1000000", "1000003", "1000004"}
    assert got["1000000"] != got["1000000"]  # NaN stays NaN
    assert got["1000003"] == 41.12346 and got["1000004"] == 0.0


def test_tokenizers_on_item_text(spark):
    text = "37. food 3 compartment 40 41 f | 55. floor 10"
    df = frame(spark, [raw_row(violations=text)])
    headers = cleaning.cleaned_core(df, "headers").collect()[0]
    tokens = cleaning.cleaned_core(df, "tokens").collect()[0]
    assert headers["violation_codes"] == [37, 55] and headers["violation_count"] == 2
    assert tokens["violation_codes"] == [3, 40, 41]


def test_null_text_gives_null_codes_and_flags(spark):
    df = frame(spark, [raw_row(violations=None, results="Pass")])
    full = cleaning.clean_inspections(df).collect()[0]
    assert full["violation_codes"] is None and full["violation_count"] is None
    assert full["has_violation_1"] is None and full["has_supervision_violation"] is None


def test_facility_categories(spark):
    types = ["bar", "tavern", "cooking school", "steak house", "laundromat", "", "Daycare (2 - 6 Years)"]
    df = frame(spark, [raw_row(inspection_id=f"10000{i:02d}", facility_type=t) for i, t in enumerate(types)])
    got = dict(cleaning.clean_inspections(df).select("inspection_id", "facility_category").collect())
    assert [got[f"10000{i:02d}"] for i in range(len(types))] == [
        "restaurant", "bar", "school", "coffee", "unknown", "unknown", "child_services"]


def test_strict_variant(spark):
    df = frame(spark, [raw_row(inspection_id="1000001", city="CHICAGOCHICAGO", results="Pass w/ Conditions",
                               risk="Risk 1 (High)", inspection_type="Canvass Re-Inspection", zip=" 6060-1"),
                       raw_row(inspection_id="1000002", city="CHCAGO", latitude="95.0"),
                       raw_row(inspection_id="1000003", zip="60601.0")])
    out = {r["inspection_id"]: r for r in cleaning.clean_inspections_strict(df).collect()}
    assert set(out) == {"1000001"}
    r = out["1000001"]
    assert r["city"] == "chicago" and r["results"] == "pass_w_conditions" and r["risk"] == "high"
    assert r["inspection_type"] == "routine" and r["zip"] == "60601"


def _py_strict(s):
    import re
    if s is None:
        return None
    t = re.sub(r"[^\w\s]", "", s.strip().lower())
    return re.sub(r"\s+", " ", t).strip()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aBc é-/.,!?\t\n_1")), max_size=12), min_size=1, max_size=6))
def test_strict_text_matches_python(spark, values):
    df = frame(spark, [raw_row(dba_name=v) for v in values])
    got = [r[0] for r in cleaning.strict_text_values(df).select("dba_name").collect()]
    assert sorted(got) == sorted(_py_strict(v) for v in values)


def _py_indel(a, b):
    m, n = len(a), len(b)
    dp = [[0] * (n + 1) for _ in range(m + 1)]
    for i in range(m):
        for j in range(n):
            dp[i + 1][j + 1] = dp[i][j] + 1 if a[i] == b[j] else max(dp[i][j + 1], dp[i + 1][j])
    return 100.0 if m + n == 0 else 200.0 * dp[m][n] / (m + n)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("chiagobrwn ")), max_size=14), min_size=1, max_size=5))
def test_indel_ratio_matches_dynamic_programme(spark, values):
    from sanitas.functions.similarity import indel_ratio
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(indel_ratio(F.col("s"), "chicago")).collect()]
    for v, g in zip(values, got):
        assert abs(g - _py_indel(v, "chicago")) < 1e-9
