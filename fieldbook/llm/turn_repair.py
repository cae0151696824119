"""Cheapest repair of damaged conversations, found with precomputed tables of turn blocks.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Turns can be kept, given another role, deleted or inserted, each at a price.
The cost of the best repair of everything after a turn depends only on how far the repaired
conversation has got: four numbers, one per state. Less their minimum, only a few different
vectors of them ever occur. So for every such vector and every possible block of ``BLOCK`` turns
the vector before the block is computed once, and a conversation is worked through backwards
with one lookup per block. The edits are then read off forwards: each block is expanded again
from the vector behind it, and of the edits that lead to the lowest cost the one with the first
letter is taken, so ties always end the same way.

Conversations are cut into pieces of at most ``PIECE_TURNS`` turns. What has to see a whole
conversation at once works on one letter per turn; texts stay with their pieces.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from fieldbook.llm.corpus import stored

BLOCK = 4
PIECE_TURNS = 256
WHITE_SPACE = " \t\n\x0b\f\r"
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn, by the state before it and the first letter of its role.
FOLLOWS = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER,
}
#: The role that an inserted or relabelled turn takes in each state.
WANTED = ("u", "u", "a", "u")
ROLES = {"u": "user", "a": "assistant"}
FAULTS = ("none", "truncated", "blank", "duplicate")

#: A turn's letter stands for its role (s, u, a or any other) and its fault.
LETTERS = {turn: chr(97 + i) for i, turn in enumerate(itertools.product("sua?", FAULTS))}
MEANING = {letter: turn for turn, letter in LETTERS.items()}
#: Turns that must go cost the same whatever their role; a dot fills up the last block.
MUST_GO = LETTERS["?", "blank"]
SYMBOLS = [letter for letter, (_, fault) in MEANING.items() if fault in FAULTS[:2]] + [MUST_GO, "."]
AS_SYMBOL = str.maketrans({letter: letter if letter in SYMBOLS else MUST_GO for letter in MEANING})

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[float]) -> Costs:
    for _ in range(2):
        costs = [min(cost, INSERT + costs[FOLLOWS[s, WANTED[s]]]) for s, cost in enumerate(costs)]
    return tuple(costs)


AT_END = _with_inserts([0, float("inf"), float("inf"), 0])


def _edits(state: int, symbol: str) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in order of their letters: letter, price and the state after it."""
    role, fault = MEANING[symbol]
    yield "D", DELETE, state
    if symbol != MUST_GO:
        extra = TRUNCATED * (fault == "truncated")
        if (state, role) in FOLLOWS:
            yield "K", extra, FOLLOWS[state, role]
        yield "R", RELABEL + extra, FOLLOWS[state, WANTED[state]]


def costs_before(symbol: str, after: Costs) -> Costs:
    """Least cost from each state on, before a turn, from those after it."""
    if symbol == ".":
        return after
    return _with_inserts([min(price + after[to] for _, price, to in _edits(state, symbol)) for state in range(4)])


@functools.cache
def block_tables() -> tuple[list[Costs], dict[str, list[tuple[int, int]]]]:
    """All cost vectors less their minimum, and for each block of symbols a list that gives, by
    the number of the vector after the block, that of the vector before it and the minimum."""
    vectors, single = [AT_END], {symbol: [] for symbol in SYMBOLS}
    for after in vectors:
        for symbol in SYMBOLS:
            costs = costs_before(symbol, after)
            least = min(costs)
            costs = tuple(cost - least for cost in costs)
            if costs not in vectors:
                vectors.append(costs)
            single[symbol].append((vectors.index(costs), least))
    blocks, size = single, 1
    while size < BLOCK:
        blocks = {
            first + second: [(blocks[first][v][0], cost + blocks[first][v][1]) for v, cost in blocks[second]]
            for first in blocks for second in blocks
        }
        size *= 2
    return vectors, blocks


@functools.lru_cache(1 << 16)
def expand(block: str, after: int, state: int) -> tuple[str, str, int]:
    """First of the cheapest edits of a block, the roles they give (a dash for a deleted turn)
    and the state behind it; ``after`` is the number of the cost vector behind the block."""
    costs = [block_tables()[0][after]]
    for symbol in reversed(block):
        costs.append(costs_before(symbol, costs[-1]))
    edits, roles = "", ""
    for symbol in block:
        here, behind = costs.pop(), costs[-1]
        while symbol != ".":
            wanted = WANTED[state]
            options = [(letter, price + behind[to], to) for letter, price, to in _edits(state, symbol)]
            options.append(("I", INSERT + here[FOLLOWS[state, wanted]], FOLLOWS[state, wanted]))
            letter, to = min((letter, to) for letter, cost, to in options if cost == here[state])
            edits += letter
            roles += "-" if letter == "D" else MEANING[symbol][0] if letter == "K" else wanted
            state = to
            if letter != "I":
                break
    return edits, roles, state


def cheapest_edits(letters: str) -> tuple[int, str, str]:
    """Cost, edits and roles of the cheapest repair of a conversation given by its turns' letters."""
    blocks = block_tables()[1]
    symbols = letters.translate(AS_SYMBOL)
    symbols += "." * (-len(symbols) % BLOCK)
    cuts = [symbols[i : i + BLOCK] for i in range(0, len(symbols), BLOCK)]
    total, vector, behind = 0, 0, []
    for block in reversed(cuts):
        behind.append(vector)
        vector, least = blocks[block][vector]
        total += least
    total += block_tables()[0][vector][START]
    state, edits, roles = START, [], []
    for block in cuts:
        some_edits, some_roles, state = expand(block, behind.pop(), state)
        edits.append(some_edits)
        roles.append(some_roles)
    while AT_END[state]:
        edits.append("I")
        roles.append(WANTED[state])
        state = FOLLOWS[state, WANTED[state]]
    return total, "".join(edits), "".join(roles)


def _cut(edits: str, sizes: Iterable[int]) -> Iterator[slice]:
    """Parts of ``edits`` that belong to pieces of so many turns; the last takes what is left."""
    start, sizes = 0, list(sizes)
    for size in sizes[:-1]:
        end = start
        while size:
            size -= edits[end] != "I"
            end += 1
        yield slice(start, end)
        start = end
    yield slice(start, None)


TURN = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())])
OUTLINE = [("piece", pa.int64()), ("letters", pa.string()), ("low", pa.int64()), ("high", pa.int64()), ("distinct", pa.int64())]
PIECE = pa.schema([("conv_id", pa.int64()), *OUTLINE, ("turns", pa.list_(TURN))])


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of the conversations in a partition sorted by conversation and turn."""
    numbers = itertools.count(TaskContext.get().partitionId() << 32)
    rows = (row for batch in batches for row in batch.to_pylist())

    def pieces() -> Iterator[dict]:
        for conv_id, group in itertools.groupby(rows, lambda row: row["conv_id"]):
            last = None
            for part in itertools.batched(group, PIECE_TURNS):
                letters = ""
                for row in part:
                    # equal rows of one turn follow one another
                    this = row["turn"], row["role"], row["text"]
                    if row["fault"] != "blank" and (row["again"] or this == last):
                        row["fault"] = "duplicate"
                    last = this
                    role = row["role"][:1]
                    letters += LETTERS[role if role in ("s", "u", "a") else "?", row["fault"]]
                known = [row["turn"] for row in part if row["turn"] is not None] or [None]
                yield {
                    "conv_id": conv_id, "piece": next(numbers), "letters": letters, "low": known[0], "high": known[-1],
                    "distinct": len(set(known) - {None}), "turns": part,
                }

    for some in itertools.batched(pieces(), 64):
        yield pa.RecordBatch.from_pylist(list(some), PIECE)


def _pieces(turns: DataFrame) -> DataFrame:
    """Conversations in pieces, with the fault of each turn."""
    role, text = (F.coalesce(F.col(name), F.lit(" ")) for name in ("role", "text"))
    stripped = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    cut_off = ~F.right(stripped, F.lit(1)).isin(*".!?")
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "*",
        F.when(stripped == "", "blank").when(cut_off, "truncated").otherwise("none").alias("fault"),
        F.md5(F.concat_ws(":", F.length("role"), "role", "text")).alias("said"),
        F.struct(F.col("turn").isNotNull().alias("known"), "turn").alias("place"),
    )
    first = rows.groupBy(F.col("conv_id").alias("in_conv"), F.col("said").alias("first_said"))
    first = first.agg(F.min("place").alias("first_place"))
    rows = rows.join(first, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("said") == F.col("first_said")))
    rows = rows.select("conv_id", "turn", "role", "text", "fault", (F.col("place") > F.col("first_place")).alias("again"))
    order = ["conv_id", "turn", "role", "text"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_cut_pieces, from_arrow_schema(PIECE))


def describe(pieces: list[dict]) -> dict:
    """Faults, cost and edits of a conversation from the outlines of its pieces in order."""
    letters = "".join(piece["letters"] for piece in pieces)
    cost, edits, roles = cheapest_edits(letters)
    faults = [MEANING[letter][1] for letter in letters]
    said = "".join(MEANING[letter][0] for letter in letters)
    known = [piece for piece in pieces if piece["distinct"]]
    gaps = 0
    if known:
        # pieces may share a turn where one ends and the next begins
        shared = sum(a["high"] == b["low"] for a, b in itertools.pairwise(known))
        gaps = known[-1]["high"] - known[0]["low"] + 1 - sum(piece["distinct"] for piece in known) + shared
    cuts = _cut(edits, [len(piece["letters"]) for piece in pieces])
    return {
        "gaps": gaps,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(said)),
        "cost": cost,
        "audit": edits,
        "parts": [{"piece": piece["piece"], "edits": edits[cut], "roles": roles[cut]} for piece, cut in zip(pieces, cuts)],
    }


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
PART = pa.struct([("piece", pa.int64()), ("edits", pa.string()), ("roles", pa.string())])
REPORT = pa.struct([*((name, pa.int64()) for name in COUNTS), ("audit", pa.string()), ("parts", pa.list_(PART))])
EDITS = pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]))


@F.arrow_udf(from_arrow_type(REPORT))
def _described(conversations: pa.Array) -> pa.Array:
    return pa.array([describe(pieces) for pieces in conversations.to_pylist()], REPORT)


def apply_edits(edits: str, roles: str, turns: list[dict]) -> list[dict]:
    """One entry per edit: its letter, and the role and text that it leaves (null if deleted)."""
    rest, out = iter(turns), []
    for edit, role in zip(edits, roles):
        turn = {"role": None, "text": ""} if edit == "I" else next(rest)
        kept = {"K": turn["role"], "D": None}.get(edit, ROLES.get(role))
        out.append({"edit": edit, "role": kept, "text": None if edit == "D" else turn["text"]})
    return out


@F.arrow_udf(from_arrow_type(EDITS))
def _applied(edits: pa.Array, roles: pa.Array, turns: pa.Array) -> pa.Array:
    return pa.array([apply_edits(*row) for row in zip(edits.to_pylist(), roles.to_pylist(), turns.to_pylist())], EDITS)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations given by their turns (``conv_id``, ``turn``, ``role``, ``text``).

    The first table has a row per conversation: ``gaps`` (turn numbers missing between the first
    and the last), the numbers of ``blank``, ``duplicate`` and ``truncated`` turns (the first
    fault of each counts), ``illegal`` neighbours by role, the ``cost`` of the cheapest repair
    and its ``audit``, a letter per edit: K keep, R give another role, D delete, I insert an
    empty turn. The second has the repaired turns in pieces (``conv_id``, ``piece``, ``edits``):
    in order of ``piece``, an ``edit``, ``role`` and ``text`` per edit, null for deleted turns.

    Turns follow one another by number, null first; equal numbers by role and text. A null role
    or text counts as one space, so such a turn is blank or has an unknown role. Blank turns and
    those whose role and text came before are always deleted. Only turns whose role begins with
    s, u or a can be kept. A null ``conv_id`` is a conversation of its own. Other columns are
    ignored, and an empty table gives empty tables.
    """
    pieces = stored(_pieces(turns), "conversation-pieces")
    outline = F.struct(*(name for name, _ in OUTLINE))
    whole = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(outline)).alias("pieces"))
    reports = stored(whole.select("conv_id", _described("pieces").alias("report")).select("conv_id", "report.*"), "conversation-repairs")
    parts = reports.select(F.inline("parts"))
    repaired = pieces.join(parts, "piece").select("conv_id", "piece", _applied("edits", "roles", "turns").alias("edits"))
    return reports.drop("parts"), repaired


def _hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation in a sorted partition; no conversation is held as a whole."""
    rows = (row for batch in batches for row in batch.to_pylist())

    def hashes() -> Iterator[dict]:
        for conv_id, group in itertools.groupby(rows, lambda row: row["conv_id"]):
            digest, between = hashlib.sha256(), b""
            for row in group:
                digest.update(between + row["lines"].encode())
                between = b"\n"
            yield {"of_conv": conv_id, "sha256": digest.hexdigest()}

    for some in itertools.batched(hashes(), 4096):
        yield pa.RecordBatch.from_pylist(list(some), pa.schema([("of_conv", pa.int64()), ("sha256", pa.string())]))


def repair_digests(turns: DataFrame) -> DataFrame:
    """The report of each conversation, with ``repaired_sha256`` of its repaired turns, a line of
    ``role:text`` each."""
    reports, repaired = repair_conversations(turns)
    left = F.filter("edits", lambda edit: edit["edit"] != "D")
    lines = F.array_join(F.transform(left, lambda edit: F.concat(edit["role"], F.lit(":"), edit["text"])), "\n")
    texts = repaired.where(F.exists("edits", lambda edit: edit["edit"] != "D")).select("conv_id", "piece", lines.alias("lines"))
    texts = texts.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    hashes = texts.mapInArrow(_hash_conversations, "of_conv long, sha256 string")
    return reports.join(hashes, F.col("conv_id").eqNullSafe(F.col("of_conv")), "left").select(
        *reports.columns, F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    )
