"""Chat transcripts with legal turns, repaired at the least cost.

A legal transcript has at most one system turn, at the start, and then user
and assistant turns that alternate, user first and assistant last. An
automaton over the role of the last turn says what may follow. Each input turn
is kept, relabelled or merged into the turn before it, and empty turns are
inserted where one is missing; dynamic programming finds the cheapest repair.

What a run of turns does to the automaton is a small table of costs from each
role before the run to each role after it, and tables of neighbouring runs
combine. A conversation is therefore cut into blocks of turns: the blocks'
tables fix the role at every border, and then each block is repaired and
rendered alone, however long the conversation is.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from shelfshare.llm.common import stored

ROLES = ("start", "system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
BLOCK_TURNS = 1000

MERGE, INSERT, RELABEL, NAME_UNKNOWN = 1.0, 2.0, 3.0, 0.5
# Which role may follow which, without a repair.
MAY_FOLLOW = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}

OPENING, CLOSING = "<|im_start|>{}\n", "<|im_end|>\n"
MARKER = r"<\|(im_start|im_end)\|>"


@lru_cache(maxsize=None)
def _step(before: int, after: int) -> tuple[float, tuple[int, ...]] | None:
    """Cost of a turn of role ``after`` and the empty turns it needs first; None if impossible."""
    if after in MAY_FOLLOW[before]:
        return 0.0, ()
    if after == before:
        return MERGE, ()
    for between in MAY_FOLLOW[before]:
        if after in MAY_FOLLOW[between]:
            return INSERT, (between,)
    return None


def _label_cost(given: int, role: int) -> float:
    """``given`` is a role's number, or -1 for a role that is missing or unknown."""
    return 0.0 if given == role else NAME_UNKNOWN if given < 0 else RELABEL


def _advance(costs: np.ndarray, given: int) -> tuple[np.ndarray, np.ndarray]:
    """Costs by last role after one more turn, and the last role before it that gave them."""
    best, source = np.full(4, np.inf), np.zeros(4, int)
    for role in (SYSTEM, USER, ASSISTANT):
        for before in range(4):
            step = _step(before, role)
            if step and costs[before] + step[0] + _label_cost(given, role) < best[role]:
                best[role], source[role] = costs[before] + step[0] + _label_cost(given, role), before
    return best, source


def run_costs(given: list[int]) -> np.ndarray:
    """Least cost from every role before a run of turns to every role after it."""
    table = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for turn in given:
        table = np.stack([_advance(row, turn)[0] for row in table])
    return table


def _ending_cost(role: int) -> float:
    """A transcript that ends otherwise gets an empty assistant turn."""
    return 0.0 if role == ASSISTANT else _step(role, ASSISTANT)[0] + INSERT


def border_roles(tables: np.ndarray) -> list[int]:
    """The last role before each run and after the last one, on the cheapest way through all."""
    costs, sources = np.array([0.0, np.inf, np.inf, np.inf]), []
    for table in tables:
        ways = costs[:, None] + table
        sources.append(ways.argmin(axis=0))
        costs = ways.min(axis=0)
    roles = [int(np.argmin(costs + [_ending_cost(r) for r in range(4)]))]
    for source in reversed(sources):
        roles.append(int(source[roles[-1]]))
    return roles[::-1]


def repaired_run(given: list[int], before: int, after: int) -> list[int]:
    """The role of each turn on the cheapest way between two border roles."""
    costs, sources = np.where(np.arange(4) == before, 0.0, np.inf), []
    for turn in given:
        costs, source = _advance(costs, turn)
        sources.append(source)
    roles, role = [], after
    for source in reversed(sources):
        roles.append(role)
        role = int(source[role])
    return roles[::-1]


def rendered_run(given: list[int], before: int, after: int, last: bool) -> tuple[list[str], str, int]:
    """What stands before each turn's text and after the run, and how many turns were changed."""
    heads, changes, previous = [], 0, before
    for turn, role in zip(given, repaired_run(given, before, after), strict=True):
        if role == previous:
            heads.append("\n")
            changes += 1
        else:
            close = "" if previous == START else CLOSING
            between = _step(previous, role)[1]
            heads.append(close + "".join(OPENING.format(ROLES[r]) + CLOSING for r in between)
                         + OPENING.format(ROLES[role]))
            changes += len(between)
        changes += turn != role
        previous = role
    tail = ""
    if last:
        missing = () if previous == ASSISTANT else (*_step(previous, ASSISTANT)[1], ASSISTANT)
        tail = CLOSING + "".join(OPENING.format(ROLES[r]) + CLOSING for r in missing)
        changes += len(missing)
    return heads, tail, changes


@F.pandas_udf(ArrayType(DoubleType()))
def _run_costs(runs: pd.Series) -> pd.Series:
    return runs.map(lambda given: run_costs(list(given)).ravel())


@F.pandas_udf(ArrayType(IntegerType()))
def _border_roles(tables: pd.Series) -> pd.Series:
    return tables.map(lambda t: border_roles(np.concatenate(list(t)).reshape(-1, 4, 4)))


def transcripts(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Repair and render every conversation of ``conv_id``, ``turn``, ``role``, ``text``.

    Returns one row per conversation and block of at most ``block_turns`` turns:
    ``conv_id``, ``part`` (from 0; the parts in order make the transcript),
    ``transcript``, ``n_turns`` and ``n_repairs``.

    * Turns are ordered by number, then role and text; a null number comes last.
    * Roles match without regard to case or surrounding space; a null or unknown
      role takes whichever role costs least.
    * Markers inside a text get spaces, ``<| im_end |>``, so no text can end its turn.
    * A null text is an empty turn. Repeated turns are merged like any other
      two turns of one role, so no text is lost.
    * Rows without a ``conv_id`` form one conversation.
    """
    role = F.array_position(F.array(*map(F.lit, ROLES[1:])), F.lower(F.trim("role")))
    slim = turns.select(
        F.to_json(F.struct("conv_id")).alias("conv"),  # a key that isn't null
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(2**62)).alias("turn"),
        F.when(role > 0, role.cast("int")).otherwise(-1).alias("role"),
        F.regexp_replace(F.coalesce("text", F.lit("")), MARKER, "<| $1 |>").alias("text"))
    # ranges of turn numbers, and blocks of them in case many turns share a number
    order = Window.partitionBy("conv", "range").orderBy("turn", "role", "text")
    slim = (slim.withColumn("range", F.floor(F.col("turn") / block_turns))
            .withColumn("at", F.row_number().over(order) - 1)
            .withColumn("block", F.struct("range", F.floor(F.col("at") / block_turns).alias("of_range"))))

    def in_order(*columns: str):
        return F.array_sort(F.collect_list(F.struct("at", "role", *columns)))

    costs = slim.groupBy("conv", "block").agg(in_order().alias("run")).select(
        "conv", "block", _run_costs(F.col("run.role")).alias("costs"))
    borders = stored(
        costs.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("block", "costs"))).alias("runs"))
        .withColumn("borders", _border_roles(F.col("runs.costs")))
        .select("conv", F.size("runs").alias("n_parts"), "borders", F.posexplode("runs.block").alias("part", "block"))
        .select("conv", "block", "part", F.col("borders")[F.col("part")].alias("before"),
                F.col("borders")[F.col("part") + 1].alias("after"),
                (F.col("part") == F.col("n_parts") - 1).alias("last")))

    @F.pandas_udf("heads array<string>, tail string, changes int")
    def render(runs: pd.Series, before: pd.Series, after: pd.Series, last: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([rendered_run(list(r), b, a, z) for r, b, a, z in zip(
            runs, before, after, last, strict=True)], columns=["heads", "tail", "changes"])

    runs = slim.groupBy("conv", "block").agg(F.first("conv_id").alias("conv_id"),
                                             in_order("text").alias("run"))
    pieces = F.zip_with("made.heads", "run.text", lambda head, text: F.concat(head, text))
    return (runs.join(borders, ["conv", "block"])
            .withColumn("made", render(F.col("run.role"), "before", "after", "last"))
            .select("conv_id", "part", F.concat(F.array_join(pieces, ""), "made.tail").alias("transcript"),
                    F.size("run").alias("n_turns"), F.col("made.changes").alias("n_repairs")))
