"""Chat transcripts: who says what, recovered by a hidden Markov model.

A transcript is plain text whose speakers are marked now and then, and not always
alike.  Each line has a hidden state, a role and whether a turn begins, and shows a
few features: the marker it begins with, the blank line before it, its length, how
it ends.  The model's counts come from transcripts with known roles.  The Viterbi
algorithm finds the most probable states of all lines together, and the turns are
then written in one canonical form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = re.compile(r"^\s*(?:#{1,4}\s*|\*\*|\[|<\|?)?\s*([A-Za-z][A-Za-z ]{0,19}?)\s*(?:\*\*\s*:|:\s*\*\*|\|?>|\]\s*:?|:)\s*")
TAG_START = re.compile(r"<(\\*)\|")
CLOSING_TAG = re.compile(r"</([A-Za-z]+)>")
# Words that name a speaker; any other marker is of kind "name".
SPEAKERS = {
    "user": ("user", "human", "question", "q", "customer", "me"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "model", "agent"),
    "system": ("system", "instruction", "instructions", "context"),
}
KINDS = {word: kind for kind, words in SPEAKERS.items() for word in words}
SMOOTHING = 0.5
TURNS_SCHEMA = "key long, turns array<struct<role:string,text:string>>, rendered string"


def features(lines: list[str]) -> list[tuple[str, ...]]:
    """What each line shows: marker, blank before, length, ending, first character."""
    found, blank = [], True
    for line in lines:
        marker = MARKER.match(line)
        body = line.strip()
        found.append(
            (
                "marker:" + (KINDS.get(marker[1].lower(), "name") if marker else "none"),
                f"blank:{blank}",
                f"length:{min(len(body).bit_length(), 10)}",
                "end:" + (body[-1:] if body[-1:] in "?!.:" else "other"),
                "first:" + ("upper" if body[:1].isupper() else "other"),
            )
        )
        blank = not body
    return found


@dataclass(frozen=True)
class RoleModel:
    """States (role, whether a turn begins) with log probabilities of the model."""

    states: list[tuple[str, bool]]
    initial: np.ndarray
    transitions: np.ndarray
    emissions: dict[str, np.ndarray]
    unseen: np.ndarray

    def roles(self, lines: list[str]) -> list[tuple[str, bool]]:
        """The most probable states of all lines (Viterbi)."""
        back, score = [], self.initial
        for number, shown in enumerate(features(lines)):
            if number:
                paths = score[:, None] + self.transitions
                back.append(paths.argmax(axis=0))
                score = paths.max(axis=0)
            score = score + sum(self.emissions.get(f, self.unseen) for f in shown)
        path = [int(score.argmax())] if lines else []
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return [self.states[i] for i in reversed(path)]


def fit_roles(labelled: DataFrame) -> RoleModel:
    """Count the model's parameters in transcripts with known turns.

    ``labelled`` has ``text``, a transcript, and ``line_roles``, for each of its
    lines the role, or ``+role`` where a turn begins.  Rows with a null, or with
    another number of lines than roles, take no part.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[tuple[str, str], int] = {}
            for row in batch.to_pylist():
                lines, roles = (row["text"] or "").split("\n"), row["line_roles"] or []
                if len(lines) != len(roles) or None in roles:
                    continue
                seen = [*zip(["<first>", *roles], roles), *((f, r) for shown, r in zip(features(lines), roles) for f in shown)]
                for pair in seen:
                    counts[pair] = counts.get(pair, 0) + 1
            if counts:
                columns = [*zip(*counts), list(counts.values())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shown", "state", "n"])

    counted = labelled.select("text", "line_roles").mapInArrow(count, "shown string, state string, n long")
    # A row for each pair of states or of feature and state: bounded by their kinds.
    counts = {(r.shown, r.state): r.n for r in counted.groupBy("shown", "state").agg(F.sum("n").alias("n")).collect()}
    names = sorted({state for _, state in counts})
    if not names:
        raise ValueError("no transcript has its roles")
    table = lambda shown: np.array([counts.get((shown, s), 0) for s in names], float) + SMOOTHING
    totals = sum((table(s) - SMOOTHING for s in ["<first>", *names]), np.zeros(len(names)))
    rows = np.array([table(s) for s in names])
    kinds = {shown for shown, _ in counts} - {"<first>", *names}
    return RoleModel(
        [(name.removeprefix("+"), name.startswith("+")) for name in names],
        np.log(table("<first>") / table("<first>").sum()),
        np.log(rows / rows.sum(axis=1, keepdims=True)),
        {kind: np.log(table(kind) / (totals + 1)) for kind in kinds},
        np.log(SMOOTHING / (totals + 1)),
    )


def without_markers(turns: list[dict]) -> list[dict]:
    """``turns`` without the markers they begin with.

    "Translate this:" or "<div>" looks like a marker but is text.  A marker is a
    word for a speaker, or a name that begins several turns, if no such word
    marks turns of the same role and no closing tag goes with it.
    """
    found = [MARKER.match(turn["text"].split("\n", 1)[0]) for turn in turns]
    names = [marker[1].lower() if marker else None for marker in found]
    times = Counter(names)
    marked = {turn["role"] for turn, name in zip(turns, names) if name in KINDS}
    tags = {tag.lower() for turn in turns for tag in CLOSING_TAG.findall(turn["text"])}
    return [
        turn | {"text": turn["text"][marker.end() :]}
        if marker and (name in KINDS or times[name] > 1 and turn["role"] not in marked and name not in tags)
        else turn
        for turn, marker, name in zip(turns, found, names)
    ]


def turns_of(text: str | None, model: RoleModel) -> list[dict]:
    """The turns of a transcript, without markers and surrounding blank space."""
    turns: list[dict] = []
    lines = text.split("\n") if text and text.strip() else []
    for line, (role, begins) in zip(lines, model.roles(lines)):
        if begins or not turns or turns[-1]["role"] != role:
            turns.append({"role": role, "text": line})
        else:
            turns[-1]["text"] += "\n" + line
    return [turn | {"text": turn["text"].strip()} for turn in without_markers(turns)]


def rendered(turns: list[dict]) -> str:
    """Turns in canonical form: ``<|role|>``, the text and ``<|end|>``, each on lines of their own.

    ``<|`` inside a text becomes ``<\\|``, with one more backslash if it has some already.  So no
    text can end its turn or begin another, and taking one backslash away gives it back.
    """
    return "".join(f"<|{turn['role']}|>\n{TAG_START.sub(r'<\\\1|', turn['text'])}\n<|end|>\n" for turn in turns)


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """``key, turns, rendered`` for every row of ``transcripts`` (``key, text``).

    A null or blank text has no turns and renders as an empty string.  Repeated
    rows are parsed each.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns = [turns_of(text.as_py(), model) for text in batch.column(1)]
            columns = [batch.column(0), pa.array(turns, kind), pa.array(map(rendered, turns), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "turns", "rendered"])

    return transcripts.select(F.col("key").cast("long"), F.col("text").cast("string")).mapInArrow(parse, TURNS_SCHEMA)
