"""Second-run relations against an independent model: reference SQL over the second delivery plus a
brute-force Python history update and upsert."""

import datetime as dt
import decimal
import hashlib
import os

import duckdb
import pytest

from starmart.jobs import warehouse
from starmart.plans.sql import GIVEN, reference_sql
from starmart.plans.staging import stg_lineitems
from starmart.sources import second_delivery
from tests.model import add_intermediate_relations

FIRST_AS_OF = "2024-07-01 00:00:00"
SECOND_AS_OF = dt.datetime(2024, 12, 1)


def _connect(folder, second):
    con = duckdb.connect()
    for t in ("src_region", "src_nation"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    if second:
        con.execute(f"CREATE VIEW src_customer AS SELECT * FROM '{folder}/src2_customer.parquet'")
        for t in ("orders", "lineitem"):
            con.execute(
                f"CREATE VIEW src_{t} AS SELECT * FROM '{folder}/src_{t}.parquet' "
                f"UNION ALL SELECT * FROM '{folder}/src2_{t}.parquet'"
            )
    else:
        for t in ("customer", "orders", "lineitem"):
            con.execute(f"CREATE VIEW src_{t} AS SELECT * FROM '{folder}/src_{t}.parquet'")
    return add_intermediate_relations(con, lambda name: _sql(name, second))


def _sql(name, second):
    if name in GIVEN:
        return f"FROM {name}"
    text = reference_sql(name)
    return text.replace(FIRST_AS_OF, "2024-12-01 00:00:00") if second else text


def _records(rel):
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    return v


def _key(rows, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _expected_history(folder):
    first = _records(_connect(folder, False).sql(_sql("customer_history_initial", False)))
    source = {r["customer_id"]: r for r in _records(_connect(folder, True).sql(_sql("int_customer", True)))}
    out, seen = [], set()
    for h in first:
        k = h["customer_id"]
        seen.add(k)
        s = source.get(k)
        if s is None:
            out.append({**h, "valid_to": SECOND_AS_OF})
        elif s["updated_at"] is not None and s["updated_at"] > h["valid_from"]:
            out.append({**h, "valid_to": s["updated_at"]})
            out.append({**s, "valid_from": s["updated_at"], "valid_to": None})
        else:
            out.append(h)
    for k, s in source.items():
        if k not in seen:
            out.append({**s, "valid_from": s["updated_at"], "valid_to": None})
    return out


def test_customer_history_update_matches_model(spark, folder):
    got = warehouse.customer_history_update(spark, folder)
    expected = _expected_history(folder)
    cols = got.columns
    assert _key([r.asDict() for r in got.collect()], cols) == _key(expected, cols)


NULL_PART = "_dbt_utils_surrogate_key_null_"


def _hash(*parts):
    def text(p):
        if p is None:
            return NULL_PART
        if isinstance(p, dt.datetime):
            return p.strftime("%Y-%m-%d %H:%M:%S.") + f"{p.microsecond // 1000:03d}"
        return str(p)

    return hashlib.md5("-".join(text(p) for p in parts).encode()).hexdigest()


def _second_batch(folder, relation, key_cols):
    """The second run's fact rows: its intermediate relation plus keys of the modelled history."""
    con = _connect(folder, True)
    rows = _records(con.sql(_sql(relation, True)))
    geo = {
        (g["nation_id"], g["region_id"]): _hash(g["geo_id"], g["valid_from"])
        for g in _records(con.sql(_sql("geography_history", True)))
        if g["valid_to"] is None
    }
    current = {h["customer_id"]: h for h in _expected_history(folder) if h["valid_to"] is None}
    out = []
    for r in rows:
        h = current.get(r["customer_id"]) if r["customer_id"] is not None else None
        cust_key = _hash(h["customer_id"], h["valid_from"]) if h else None
        # NULL ids never match a geography version.
        matchable = h and h["nation_id"] is not None and h["region_id"] is not None
        geo_key = geo.get((h["nation_id"], h["region_id"])) if matchable else None
        out.append({**r, key_cols[0]: _hash(*[r[c] for c in key_cols[1:]]), "customer_scd_key": cust_key,
                    "geo_scd_key": geo_key})
    return out


def _expected_merge(start, batch, cursor, key):
    mark = max((r[cursor] for r in start if r[cursor] is not None), default=dt.date(1900, 1, 1))
    kept = [r for r in batch if r[cursor] is not None and r[cursor] > mark]
    kept_keys = {r[key] for r in kept}
    return [r for r in start if r[key] not in kept_keys] + kept


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lines_shipped_after_a_mark_are_those_of_the_whole_delivery(spark, data_root, folder):
    run = second_delivery(f"{data_root}/{folder}")
    lines, mark = run.read(spark, "lineitem"), dt.date(1997, 1, 1)
    whole = stg_lineitems(lines, run.as_of).where("ship_date is null or ship_date > date'1997-01-01'")
    late = stg_lineitems(lines, run.as_of, shipped_after=mark)
    assert late.count() > 0
    assert late.exceptAll(whole).count() == 0 and whole.exceptAll(late).count() == 0
