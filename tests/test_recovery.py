"""Complete records of cut-off files, against bodies whose records are known. All records are made up."""

import datetime as dt
import json
import os
import random

import pytest

from starmart.functions.broken_json import recovered_records

STRINGS = ["PayPal", 'a "quoted" \\ text', "ä\n €", "}{][,:", "😀"]


def made_up(rng, n):
    return [{"sale_id": rng.randint(1, 99), "unit_price": rng.choice([1.5, -2e-7, None, True]), "device_type": rng.choice(STRINGS),
             "extra": rng.choice([[], [1, {"a": []}], {"array": [1]}])} for _ in range(n)]


@pytest.mark.parametrize("shape", ["array", "pretty", "wrapped", "wrapped late", "lines"])
def test_every_cut_gives_the_records_before_it(shape):
    rng = random.Random(shape)
    for ascii in (True, False):
        records = made_up(rng, 4)
        dump = lambda x, **k: json.dumps(x, ensure_ascii=ascii, **k)
        if shape == "lines":
            body = "\n".join(map(dump, records))
        elif shape.startswith("wrapped"):
            body = dump(({"array": records} if shape == "wrapped" else {"source": [{"a": 1}], "n": 4, "array": records, "end": "x"}))
        else:
            body = dump(records, indent=2 if shape == "pretty" else None)
        # Where each record ends in the body.
        ends, at = [], 0
        if shape.startswith("wrapped"):
            at = body.index('"array": [', body.index('"n"') if shape == "wrapped late" else 0)
        for r in records:
            text = dump(r) if shape != "pretty" else "\n".join("  " + x for x in dump(r, indent=2).split("\n")).strip()
            at = body.index(text, at) + len(text)
            ends.append(at)
        for cut in range(1, len(body)):
            found = recovered_records(body[:cut])
            if shape == "lines" and (cut in ends or body[cut - 1] == "\n"):
                assert found is None  # nothing is missing
            else:
                assert found is not None, body[:cut]
                assert [json.loads(f) for f in found] == [r for r, end in zip(records, ends) if end <= cut]


@pytest.mark.parametrize("body", [
    "", "  ", "[]", '[{"a":1}]', '{"array":[{"a":1}]}', '{"a":1}\n{"a":2}\n', '[{"a":1} {"a"', '[{"a":1},,{"a"', '[{"a":NaN},{"a"', '[1,{"a"',
    '{"a":1}{"a":', '{"a":1}\nx\n{"a":', '[{"a":1}]]', '[{"a":1}],', "nul", '{"a" 1', '[{"a":1]', '{"a":01,', '[{"a":1}}', '{"array":[{"a":1}]],',
])
def test_other_bodies_give_nothing(body):
    assert recovered_records(body) is None
