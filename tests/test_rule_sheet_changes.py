"""Changes of the rule sheet between two dates, against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest

from clearfee.operators.rules import EVALUATED_CRITERIA, VERSION_COLUMNS
from clearfee.plans import pricing

from conftest import data_dir


def changes(rows, before, after):
    def cell(row, name):
        value = row[name]
        if value is None:
            return ""
        if name not in EVALUATED_CRITERIA:
            return format(value, "f") if hasattr(value, "as_tuple") else str(value)
        text = value.replace(" ", "").upper()
        return "" if text in ("NAN", "NONE") else text

    sides = []
    for date in (before, after):
        rules = {}
        for row in rows:
            if (row.rule_id is not None and row.valid_from and row.valid_from <= date
                    and (row.valid_until is None or row.valid_until >= date)):
                texts = {c: cell(row, c) for c in row.__fields__ if c not in VERSION_COLUMNS}
                known = rules.setdefault((row.region_country_code, row.rule_id), texts)
                known.update({c: max(known[c], t, key=str.encode) for c, t in texts.items()})
        sides.append(rules)
    old, new = sides
    for key in old.keys() | new.keys():
        if key not in old or key not in new:
            yield *key, "ended" if key in old else "added", "", "", ""
        else:
            yield from ((*key, "changed", c, t, new[key][c]) for c, t in old[key].items() if t != new[key][c])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("dates", [(dt.date(2025, 3, 31), dt.date(2026, 4, 1)),
                                   (dt.date(2024, 4, 14), dt.date(2025, 8, 1))])
def test_changes_between_two_dates(spark, folder, dates):
    root = data_dir(folder)
    found = sorted(map(tuple, pricing.rule_sheet_changes(spark, root, *dates).collect()))
    expected = sorted(changes(spark.read.parquet(f"{root}/fee_rule.parquet").collect(), *dates))
    assert found == expected
    assert found
