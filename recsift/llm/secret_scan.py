"""Find secrets with one automaton for all rules.

Each rule has a *trigger*: a regular expression that matches where a finding
of the rule starts, and nowhere else. All triggers are compiled together, read
backwards, into one deterministic automaton (subset construction, then
minimisation) whose transitions are a plain array. One pass over a text's
bytes, from its end to its start, gives the places where findings of any rule
start. From there each is read to its end; nothing else is looked at again.

The pass runs over thousands of stretches of a batch at once. Stretches are
cut at bytes that return the automaton to its start from any state, so
no match is cut.

Null and empty texts have no findings. Offsets are in characters, the end
exclusive. Other columns play no part.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from re import _constants as sre
from re import _parser as sre_parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, sha256_hex, whole_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Rule(NamedTuple):
    kind: str
    trigger: str
    pattern: str
    flags: int = 0
    group: int = 0  # the group whose length counts
    least: int = 1  # a finding's least length


_ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

#: In order of precedence where findings start together.
RULES = (
    Rule("assign", _ASSIGN + "[A-Za-z0-9+/_.=-]", _ASSIGN + "([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII, 2, 6),
    Rule("access", "AKIA[A-Z0-9]", "AKIA[A-Z0-9]+", least=20),
    Rule("hex", "[0-9a-f]{24}", "[0-9a-f]+", least=24),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", "gh[opsur]_[A-Za-z0-9]", "gh[opsur]_[A-Za-z0-9]+", least=40),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")


class _Nfa:
    """A nondeterministic automaton over bytes, built from parsed regexes."""

    def __init__(self) -> None:
        self.steps: list[tuple[frozenset[int], int]] = []  # of each state: its bytes, its next state
        self.free: list[list[int]] = []  # of each state: states reached without reading

    def state(self) -> int:
        self.steps.append((frozenset(), -1))
        self.free.append([])
        return len(self.steps) - 1

    def add(self, parsed, start: int, fold: bool) -> int:
        """Append what ``parsed`` matches, read backwards, behind ``start``; the state in which it ends."""
        for op, arg in parsed[::-1]:
            if op in (sre.LITERAL, sre.IN, sre.ANY):
                start = self._read(start, self._bytes(op, arg, fold))
            elif op is sre.SUBPATTERN:
                start = self.add(arg[3], start, fold)
            elif op is sre.BRANCH:
                end = self.state()
                for way in arg[1]:
                    first = self.state()
                    self.free[start].append(first)
                    self.free[self.add(way, first, fold)].append(end)
                start = end
            elif op is sre.MAX_REPEAT:
                low, high, body = arg
                for _ in range(low):
                    start = self.add(body, start, fold)
                if high is sre.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(body, loop, fold)].append(loop)
                    start = loop
                else:
                    end = self.state()
                    for _ in range(high - low):
                        self.free[start].append(end)
                        start = self.add(body, start, fold)
                    self.free[start].append(end)
                    start = end
            else:
                raise ValueError(f"not supported in a trigger: {op}")
        return start

    def _read(self, start: int, on: frozenset[int]) -> int:
        here, end = self.state(), self.state()
        self.free[start].append(here)
        self.steps[here] = (on, end)
        return end

    def _bytes(self, op, arg, fold: bool) -> frozenset[int]:
        if op is sre.ANY:
            return frozenset(range(256)) - {10}
        found: set[int] = set()
        for kind, value in [(op, arg)] if op is sre.LITERAL else arg:
            found |= {value} if kind is sre.LITERAL else set(range(value[0], value[1] + 1))
        if fold:
            found |= {ord(c) for b in found for c in (chr(b).lower(), chr(b).upper())}
        return frozenset(found)

    def closure(self, states) -> frozenset[int]:
        """All states reached from these without reading, those that read or end a rule kept."""
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(s for s in seen if self.steps[s][1] >= 0 or not self.free[s])


class Automaton(NamedTuple):
    classes: np.ndarray  # byte -> class of bytes that no rule tells apart
    table: np.ndarray  # state * number of classes + class -> next state
    fires: np.ndarray  # state -> bits of the rules that fire on entering it
    width: int
    resets: np.ndarray  # byte -> does it lead from every state to the start?


def compile_rules(rules=RULES) -> Automaton:
    nfa, ends = _Nfa(), {}
    begin = nfa.state()
    for k, rule in enumerate(rules):
        first = nfa.state()
        nfa.free[begin].append(first)
        ends[nfa.add(sre_parser.parse(rule.trigger), first, bool(rule.flags & re.IGNORECASE))] = 1 << k
    alike: dict[tuple, int] = {}
    classes = np.array([alike.setdefault(tuple(b in on for on, _ in nfa.steps), len(alike)) for b in range(256)], np.uint8)
    members = [int(np.flatnonzero(classes == c)[0]) for c in range(len(alike))]

    root = nfa.closure([begin])
    number, order, rows = {root: 0}, [root], []
    after = {s: nfa.closure([to]) for s, (_, to) in enumerate(nfa.steps) if to >= 0}
    for states in order:
        row = []
        for byte in members:
            to = root.union(*(after[s] for s in states if s in after and byte in nfa.steps[s][0]))
            if to not in number:
                number[to] = len(order)
                order.append(to)
            row.append(number[to])
        rows.append(row)
    table = np.array(rows)
    fires = np.array([sum(ends.get(s, 0) for s in states) for states in order])

    part = np.unique(fires, return_inverse=True)[1]
    while True:  # split states until those left together behave alike
        finer = np.unique(np.column_stack([part, part[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == part.max():
            break
        part = finer
    part = (part - part[0]) % (part.max() + 1)  # the start is state 0
    one = np.unique(part, return_index=True)[1]
    table, fires = part[table[one]], fires[one]
    return Automaton(classes, table.astype(np.int32).ravel(), fires, table.shape[1], (table == 0).all(axis=0)[classes])


#: Bytes of a stretch, about; bytes scanned at once.
STRETCH, SLAB = 1024, 1 << 22


def finding_starts(texts: list[bytes], dfa: Automaton) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text with findings: its number, the bytes where they start, rising, and the bits of their rules."""
    gap = bytes([int(np.flatnonzero(dfa.resets)[0])])
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (size < SLAB or last == first):
            size += len(texts[last]) + 1
            last += 1
        data = np.frombuffer(gap.join(texts[first:last]) + gap, np.uint8)[::-1]
        cuts = np.flatnonzero(dfa.resets[data]) + 1
        wanted = np.searchsorted(cuts, np.arange(STRETCH, len(data), STRETCH))
        starts = np.unique(np.concatenate([[0], cuts[wanted[wanted < len(cuts)]]]))
        starts = starts[starts < len(data)]
        lengths = np.diff(np.append(starts, len(data)))
        by_length = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[by_length], lengths[by_length]
        left = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # stretches longer than t
        codes, state = dfa.classes[data], np.zeros(len(starts), np.int32)
        places, rules = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for t, n in enumerate(left):
            state = dfa.table[state[:n] * dfa.width + codes[starts[:n] + t]]
            bits = dfa.fires[state]
            if bits.any():
                hit = np.flatnonzero(bits)
                places.append(len(data) - 1 - (starts[hit] + t))
                rules.append(bits[hit])
        place, bits = np.concatenate(places), np.concatenate(rules)
        order = np.argsort(place)
        place, bits = place[order], bits[order]
        begins = np.cumsum([0] + [len(t) + 1 for t in texts[first:last]])
        bounds = np.searchsorted(place, begins)
        for n in np.flatnonzero(np.diff(bounds)):
            here = slice(bounds[n], bounds[n + 1])
            yield first + int(n), place[here] - begins[n], bits[here]
        first = last


def findings(text: bytes, starts: np.ndarray, bits: np.ndarray, rules) -> list[dict]:
    """Leftmost non-overlapping findings of each rule, those too short dropped; by start, then rule."""
    found = []
    for k, rule in enumerate(rules):
        pattern, end = re.compile(rule.pattern.encode(), rule.flags), 0
        for start in starts[bits >> k & 1 == 1].tolist():
            if start >= end:
                match = pattern.match(text, start)
                end = match.end()
                if len(match[rule.group]) >= rule.least:
                    found.append((start, k, end))
    if found and not text.isascii():  # from bytes to characters
        before = np.append(0, np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))
        found = [(int(before[start]), k, int(before[end])) for start, k, end in found]
    return [{"kind": rules[k].kind, "start": start, "end": end} for start, k, end in sorted(found)]


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secrets(text: Column, rules=RULES) -> Column:
    """The secrets in a text: an array of (kind, start, end)."""
    dfa = compile_rules(rules)

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [t or b"" for t in batch.cast(pa.binary()).to_pylist()]
            found = [[] for _ in texts]
            for n, starts, bits in finding_starts(texts, dfa):
                found[n] = findings(texts[n], starts, bits, rules)
            yield pa.array(found, SPANS)

    return F.arrow_udf(scan, "array<struct<kind:string,start:bigint,end:bigint>>")(text)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all spans."""
    found = documents(spark, tables_dir).select("doc_id", secrets(whole_text()).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), sha256_hex(listed(base)).alias("base_sha256"), listed(F.col("found")).alias("spans"))
