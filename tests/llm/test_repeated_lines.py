"""Repeated lines against a brute-force version. All texts are made up for the tests."""

import random
from collections import defaultdict

import pytest

from shopline.llm.repeated_lines import drop_repeated_lines

SCHEMA = "doc_id long, text string, keep string"  # a column whose name the job uses itself


def made_up(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    notices = [f"Notice {i} of the house, which every page is to carry é{'!' * i}" for i in range(6)]
    rows = [(i, "\n".join(draw.choice([draw.choice(notices), "  " + draw.choice(notices).upper() + "\t", f"own line {draw.random()}", "short", ""])
                          for _ in range(draw.randrange(12)))) for i in range(60)]
    return [(i, t, "x") for i, t in rows + [(7, notices[0]), (7, "another text\n" + notices[0]), (3, None), (None, notices[1]), (None, None), rows[5], rows[5],
                                            (99, "\n".join([notices[2]] * 3000)), (101, notices[2]), (100, "\r\n" + notices[3] + "\r\n")]]


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


@pytest.mark.parametrize("hot_part", [0, 0.05, 1])
def test_lines_stay_in_the_last_document_that_has_them(spark, hot_part):
    rows = made_up(4)
    holders = defaultdict(set)
    order = lambda i: -1 if i is None else i
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(i))
    expected = []
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or order(i) == max(holders[key(x)])]
        expected.append((i, len(lines), len(lines) - len(stay), "\n".join(stay)))
    found = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), hot_part=hot_part).collect()
    assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in found), key=str) == sorted(expected, key=str)
    assert sum(e[2] for e in expected) > 3000


def test_an_empty_table_gives_an_empty_one(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_holders_of_a_line_meet_by_range_without_python(spark, capsys):
    drop_repeated_lines(spark.createDataFrame(made_up(1), SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning(line" in plan and "Python" not in plan and "Arrow" not in plan
