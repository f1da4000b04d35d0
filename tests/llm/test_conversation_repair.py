"""Test conversation repair against a brute-force search over edit scripts. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product

import pytest

from snapflow.llm.conversation_repair import repair_conversations, repair_report
from snapflow.llm.edit_lattice import Costs, audit_of, path_cost
from tests.compare import rows
from tests.llm.corpus import random_text, table, with_conflicting_columns

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
WHITE_SPACE = " \t\n\v\f\r"


def enumerate_edit_scripts(shape: str, costs: Costs):
    """Yield (cost, audit) for each script that produces a valid conversation with at most two consecutive inserts."""
    inserts = [
        (costs.insert * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    steps = [inserts]
    for symbol in shape:
        penalty = costs.truncated * symbol.isupper()
        retaining_edits = [
            (penalty, "K", symbol.lower()),
            *((costs.rerole + penalty, "R", role) for role in "ua"),
        ]
        steps += [
            [(costs.delete, "D", ""), *retaining_edits * (symbol != "x")],
            inserts,
        ]
    for script in product(*steps):
        edit_costs, audit, roles = zip(*script)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            yield sum(edit_costs), "".join(audit)


def reference_report(conv_id: int, turns: list[tuple]) -> tuple:
    """Compute one conversation's expected report by memoized recursion over its (turn, role, text) rows."""
    turns = sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    messages = [row[1:] for row in turns]

    def detect_defect(pos: int) -> str | None:
        if not (text := messages[pos][1].rstrip(WHITE_SPACE)):
            return "blank"
        return (
            "duplicate"
            if messages[pos] in messages[:pos]
            else None if text[-1] in ".!?" else "truncated"
        )

    @cache
    def find_best_repair(pos: int, prev_role: str, insert_count: int) -> tuple:
        next_role = "assistant" if prev_role == "u" else "user"
        transitions = []
        if pos == len(messages) and prev_role in ("", "a"):
            return 0, "", ()
        if insert_count < 2:
            transitions.append(
                (
                    2,
                    "I",
                    (f"{next_role}:",),
                    find_best_repair(pos, next_role[0], insert_count + 1),
                )
            )
        if pos < len(messages):
            (role, text), penalty = messages[pos], detect_defect(pos) == "truncated"
            transitions.append((3, "D", (), find_best_repair(pos + 1, prev_role, 0)))
            if detect_defect(pos) not in ("blank", "duplicate"):
                transitions.append(
                    (
                        2 + penalty,
                        "R",
                        (f"{next_role}:{text}",),
                        find_best_repair(pos + 1, next_role[0], 0),
                    )
                )
                if role[:1] == next_role[0] or (role[:1], prev_role) == ("s", ""):
                    transitions.append(
                        (
                            penalty,
                            "K",
                            (f"{role}:{text}",),
                            find_best_repair(pos + 1, role[0], 0),
                        )
                    )
        candidates = (
            (cost + rest[0], edit + rest[1], lines + rest[2])
            for cost, edit, lines, rest in transitions
        )
        return min(candidates, default=(10**9, "", ()))

    turn_numbers = {row[0] for row in turns} - {None}
    defects = list(map(detect_defect, range(len(messages))))
    cost, audit, lines = find_best_repair(0, "", 0)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(
            first[0][:1] + second[0][:1] not in ("su", "ua", "au")
            for first, second in pairwise(messages)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    "costs", [Costs(), Costs(rerole=1, delete=1, insert=1, truncated=0)]
)
def test_finds_min_cost_edit_script_with_lexicographic_tie_break(costs):
    shapes = [
        "".join(shape)
        for size in range(3)
        for shape in product("suaoSUAx", repeat=size)
    ]
    for shape in (*shapes, "sua", "uuu", "aaa", "ssa", "Uxa", "aUs", "sAu"):
        path = costs.edits(shape)
        assert (path_cost(path), audit_of(path)) == min(
            enumerate_edit_scripts(shape, costs)
        ), shape


@pytest.mark.parametrize("piece_rows", [1000, 3])
def test_reports_match_reference_regardless_of_chunk_size(spark, piece_rows):
    rng = random.Random(1)
    roles = ["user", "assistant"] * 5 + ["system", "tool", "admin", "User", ""]

    def generate_turn() -> tuple:
        text = rng.choice(
            [
                "",
                " \v",
                "Yes.",
                *(
                    f"{rng.random()}{suffix}"
                    for suffix in (".", "?\f", "!", "", "\xa0")
                ),
            ]
        )
        return rng.choice([None, *range(-2, 30)]), rng.choice(roles), text

    conversations = {
        conv_id: [generate_turn() for _ in range(rng.choice([1, 2, 3, 5, 8, 40]))]
        for conv_id in range(150)
    }
    conversations[-1] = [(0, "user", "Again.")] * 50
    turns_df = table(
        spark,
        [(conv_id, *row) for conv_id, turns in conversations.items() for row in turns],
        TURNS_SCHEMA,
    )
    report_df = repair_report(repair_conversations(turns_df, piece_rows=piece_rows))
    assert rows(report_df) == sorted(
        reference_report(*conversation) for conversation in conversations.items()
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{random_text(1, 100_000)}."
    values = [
        (1, None, None, None),
        (None, 0, "user", "Hi."),
        *[(2, 5, "assistant", long_text)] * 2,
    ]
    values += [(3, -(2**63), None, "Hi."), (3, 2**63 - 1, "assistant", "Bye.")]
    turns_df = with_conflicting_columns(
        table(spark, values, TURNS_SCHEMA),
        "rows",
        "piece",
        "audit",
        "is_repeat",
        "messages",
    )
    assert rows(
        repair_conversations(turns_df).selectExpr(
            "conv_id", "gaps", "audit", "string(messages)"
        )
    ) == [
        (1, 0, "D", "[]"),
        (2, 0, "IKD", f"[{{null, user, }}, {{5, assistant, {long_text}}}]"),
        (
            3,
            None,
            "RK",
            f"[{{{-(2**63)}, user, Hi.}}, {{{2**63 - 1}, assistant, Bye.}}]",
        ),
    ]
    assert (
        rows(repair_report(repair_conversations(table(spark, [], TURNS_SCHEMA)))) == []
    )
