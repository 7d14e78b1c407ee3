"""Personal data in texts: fixed patterns, and a tagger that reads characters.

The tagger is a bidirectional LSTM with CRF transitions, written and trained in numpy. It learns from
the places that the patterns find, shown also in disguise (a phone number without its country code, an
address with "at"), and so finds spans that the patterns miss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which keeps long runs from being tried again and again.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGNS = re.compile("[0-9@]")
WRITTEN_SIGNS = re.compile("[0-9@]|(?<![A-Za-z])[Aa][Tt](?![A-Za-z])")  # also the "at" of an address in disguise
WINDOW, STRIDE = 96, 48
CHARACTERS, HIDDEN, TAGS = 129, 16, len(KINDS) + 1
SHORTEST = 7
CHARACTERS_READ = 1 << 20  # by the tagger at a time
SPANS = "array<struct<kind:int,start:int,end:int>>"


# ---- Fixed patterns ---------------------------------------------------------------------

def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of EMAIL, looked for from each @ backwards, so that texts without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (found := EMAIL.match(text, start)):
            yield found.span()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def fixed_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """(kind, start, end) of what the patterns find, and (start, end) of matches that failed their check."""
    found, failed = [(0, *span) for span in emails(text)], []
    digits = lambda s: [c for c in s if "0" <= c <= "9"]
    checks = ((IP, lambda s: all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in s.split("."))),
              (CARD, lambda s: 16 <= len(d := digits(s)) <= 19 and luhn("".join(d))),
              (PHONE, lambda s: 8 <= len(digits(s)) <= 15))
    for kind, (pattern, check) in enumerate(checks, 1):
        for match in pattern.finditer(text):
            if check(match[0]):
                found.append((kind, *match.span()))
            elif kind != 2 or match.end() - match.start() >= 13:  # shorter numbers were never taken for cards
                failed.append(match.span())
    return found, failed


# ---- The tagger -------------------------------------------------------------------------

def codes(text: str) -> np.ndarray:
    """A number per character; all beyond ASCII are one."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), CHARACTERS - 1).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _most(x: np.ndarray, axis: int) -> np.ndarray:
    """Logarithm of the sum of exponentials."""
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Emissions come from two LSTMs that read a window forwards and backwards; `moves` scores tag after tag."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 0.15, shape)
        self.weights = {"moves": np.zeros((TAGS, TAGS)), "tags": draw(2 * HIDDEN, TAGS), "bias": np.zeros(TAGS)}
        for way in "fb":
            self.weights |= {f"in_{way}": draw(CHARACTERS, 4 * HIDDEN), f"rec_{way}": draw(HIDDEN, 4 * HIDDEN)}

    def _read(self, x: np.ndarray, way: str, learning: bool = True) -> tuple[np.ndarray, list]:
        """Hidden states (time, window, HIDDEN) of one LSTM, and what its gradient needs if it is learning."""
        into, again = self.weights[f"in_{way}"], self.weights[f"rec_{way}"]
        h = c = np.zeros((x.shape[1], HIDDEN), into.dtype)
        states, kept = np.zeros((len(x), x.shape[1], HIDDEN), into.dtype), []
        for t in range(len(x)):
            gates = into[x[t]] + h @ again
            i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN] + 1), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN:])
            before, h_before = c, h
            c = f * c + i * g
            h = o * np.tanh(c)
            states[t] = h
            if learning:
                kept.append((i, f, o, g, c, before, h_before))
        return states, kept

    def _learn(self, x: np.ndarray, way: str, kept: list, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one LSTM, from the errors of its hidden states back through time."""
        again = self.weights[f"rec_{way}"]
        into_g, again_g = np.zeros_like(self.weights[f"in_{way}"]), np.zeros_like(again)
        dh = dc = 0.0
        for t in reversed(range(len(x))):
            i, f, o, g, c, before, h_before = kept[t]
            dh, squashed = dh + error[t], np.tanh(c)
            dc = dc + dh * o * (1 - squashed ** 2)
            gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
            np.add.at(into_g, x[t], gates)
            again_g += h_before.T @ gates
            dh, dc = gates @ again.T, dc * f
        return {f"in_{way}": into_g, f"rec_{way}": again_g}

    def rounded(self) -> "Tagger":
        """The same tagger with 32-bit weights, which reads faster."""
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        return self

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Scores (window, time, tag) for windows given as character codes (window, time)."""
        states = np.concatenate([self._read(x.T, "f", False)[0], self._read(x.T[::-1], "b", False)[0][::-1]], axis=2)
        return (states @ self.weights["tags"] + self.weights["bias"]).transpose(1, 0, 2)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags y, and its gradients, by the forward-backward algorithm."""
        x, y, moves = x.T, y.T, self.weights["moves"]
        (ahead, kept_f), (back, kept_b) = self._read(x, "f"), self._read(x[::-1], "b")
        states = np.concatenate([ahead, back[::-1]], axis=2)
        scores = states @ self.weights["tags"] + self.weights["bias"]
        length, windows = x.shape
        alpha, beta = np.zeros_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, length):
            alpha[t] = scores[t] + _most(alpha[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            beta[t] = _most(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        whole = _most(alpha[-1], 1)
        error = np.exp(alpha + beta - whole[:, None])
        pairs = np.exp(alpha[:-1, :, :, None] + moves + (scores + beta)[1:, :, None, :] - whole[:, None, None]).sum(axis=(0, 1))
        np.add.at(pairs, (y[:-1], y[1:]), -1)
        at, of = np.arange(length)[:, None], np.arange(windows)
        loss = (whole - scores[at, of, y].sum(axis=0) - moves[y[:-1], y[1:]].sum(axis=0)).mean()
        error[at, of, y] -= 1
        hidden = error @ self.weights["tags"].T
        found = {"moves": pairs, "tags": np.einsum("twh,twk->hk", states, error), "bias": error.sum(axis=(0, 1))}
        found |= self._learn(x, "f", kept_f, hidden[:, :, :HIDDEN]) | self._learn(x[::-1], "b", kept_b, hidden[::-1, :, HIDDEN:])
        return float(loss), {k: v / windows for k, v in found.items()}

    def train(self, x: np.ndarray, y: np.ndarray, rounds: int = 8, batch: int = 64, rate: float = 0.02) -> "Tagger":
        """Adam over the windows in a fixed random order."""
        random, step = np.random.default_rng(11), 0
        mean, spread = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(rounds):
            order = random.permutation(len(x))
            for at in range(0, len(x), batch):
                step += 1
                for k, g in self.gradients(x[order[at:at + batch]], y[order[at:at + batch]])[1].items():
                    mean[k] += 0.1 * (g - mean[k])
                    spread[k] += 0.001 * (g * g - spread[k])
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-8)
        return self

    def decode(self, scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The best tags for each sequence as a whole. They lie one after the other in `scores` (place, tag) and
        are decoded side by side, the longest first, so that at each step those that still go on come first."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        going = np.searchsorted(-sizes, -np.arange(1, sizes[0]), "left")  # how many are longer than each step
        best, back = scores[starts], []
        for step, n in enumerate(going.tolist(), 1):
            ways = best[:n, :, None] + self.weights["moves"]
            back.append(ways.argmax(axis=1).astype(np.uint8))
            best[:n] = ways.max(axis=1) + scores[starts[:n] + step]
        tags, now = np.zeros(len(scores), np.uint8), best.argmax(axis=1)
        for step in range(len(back), 0, -1):
            n = going[step - 1]
            tags[starts[:n] + step] = now[:n]
            now[:n] = back[step - 1][np.arange(n), now[:n]]
        tags[starts] = now
        return tags


def stretches(text: str) -> Iterator[tuple[int, str]]:
    """(start, part) of the parts of a text that can hold personal data: windows on a fixed grid around digits,
    @ and the word "at", joined where they overlap. Every kind has one of these signs."""
    first = last = -2
    for match in WRITTEN_SIGNS.finditer(text):
        at = match.start() // STRIDE
        if at > last + 2:
            if last >= 0:
                yield max(0, first - 1) * STRIDE, text[max(0, first - 1) * STRIDE:(last + 2) * STRIDE]
            first = at
        last = at
    if last >= 0:
        yield max(0, first - 1) * STRIDE, text[max(0, first - 1) * STRIDE:(last + 2) * STRIDE]


def tag_stretches(tagger: Tagger, parts: list[str]) -> Iterator[list[tuple[int, int, int]]]:
    """(kind, start, end) in each stretch. All are read together, CHARACTERS_READ at a time.

    Each character's scores are averaged over the windows that hold it, those counting most in which it
    lies near the middle; then each stretch is decoded as a whole.
    """
    upto = np.cumsum([len(p) for p in parts]) // CHARACTERS_READ
    for cut in np.split(np.arange(len(parts)), np.flatnonzero(np.diff(upto)) + 1) if parts else ():
        own = [parts[i] for i in cut]
        windows = np.array([max(1, -(-(len(p) - WINDOW) // STRIDE) + 1) for p in own])
        sizes = (windows - 1) * STRIDE + WINDOW
        starts = np.cumsum(sizes) - sizes
        x = codes("".join([p.ljust(n) for p, n in zip(own, sizes.tolist())]))
        number = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        places = (np.repeat(starts, windows) + number * STRIDE)[:, None] + np.arange(WINDOW)
        scores, weights = np.zeros((len(x), TAGS), np.float32), np.zeros((len(x), 1), np.float32)
        middle = (np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]) + 1).astype(np.float32)[:, None]
        for begin in range(0, len(places), 1024):
            block = slice(begin, begin + 1024)
            found = middle * tagger.emissions(x[places[block]])
            for odd in (0, 1):  # every other window, as neighbours overlap
                some = number[block] % 2 == odd
                scores[places[block][some]] += found[some]
                weights[places[block][some]] += middle
        tags = tagger.decode(scores / weights, starts, sizes)
        for part, start in zip(own, starts.tolist()):
            found = tags[start:start + len(part)]
            if not found.any():
                yield []
                continue
            edges = np.flatnonzero(np.diff(found.astype(np.int8), prepend=0, append=0)).tolist()
            yield [(int(found[a]) - 1, a, b) for a, b in zip(edges, edges[1:]) if found[a]]


def disguised(part: str, tags: np.ndarray, random: np.random.Generator) -> tuple[str, np.ndarray]:
    """The window with a labelled span written another way; its characters keep their tags."""
    for kind, pattern, other in ((4, r"\+[0-9]+ ?", ""), (1, "@", random.choice([" at ", " [at] ", "(at)"]))):
        for match in re.finditer(pattern, part):
            if tags[match.start()] == kind:
                cut = np.full(len(other), kind)
                return part[:match.start()] + other + part[match.end():], np.concatenate([tags[:match.start()], cut, tags[match.end():]])
    return part, tags


def train_tagger(windows: list[tuple[str, list]]) -> Tagger:
    """A tagger from (text, spans) windows, half of them shown in disguise as well."""
    random, x, y = np.random.default_rng(3), [], []
    for text, spans in windows:
        tags = np.zeros(len(text), np.int64)
        for kind, start, end in spans:
            tags[max(0, start):max(0, end)] = kind + 1
        for part, own in {(text, tuple(tags)), *([(lambda p, t: (p, tuple(t)))(*disguised(text, tags, random))] if random.random() < 0.5 else [])}:
            x.append(np.append(codes(part), np.full(WINDOW, 32))[:WINDOW])
            y.append(np.append(own, np.zeros(WINDOW, np.int64))[:WINDOW].astype(np.int64))
    order = sorted(range(len(x)), key=lambda i: x[i].tobytes())  # sets have no order of their own
    return Tagger().train(np.array(x)[order], np.array(y)[order]) if x else Tagger()


# ---- The operator -----------------------------------------------------------------------

def find_personal_data(docs: DataFrame, sample: int = 1200, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of `docs`: `key`, base (spans that the patterns find) and spans (those and the tagger's).

    Spans are (kind, start, end), kind being the place in KINDS, in characters and the end exclusive, sorted.
    The tagger is trained on at most `sample` windows, chosen by hash from all documents; everything else covers all
    data. Its spans are added where they touch no span of the patterns and no match that failed its
    check, such as a card number with a wrong check digit. Null and empty texts have no spans, and
    without any labelled window the tagger adds none.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [spans_type(), pa.list_(pa.list_(pa.int32())), pa.list_(pa.struct([("start", pa.int32()), ("part", pa.string())]))]
        for batch in filter(len, batches):
            rows = []
            for value in batch.column("text"):
                value = value.as_py() or ""
                found, failed = fixed_spans(value)
                rows.append((as_spans(found), failed, [{"start": s, "part": p} for s, p in stretches(value)]))
            yield pa.RecordBatch.from_arrays([batch.column("key"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                             names=["key", "base", "failed", "parts"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        scan, f"key {kind}, base {SPANS}, failed array<array<int>>, parts array<struct<start:int,part:string>>")
    rows = stored(rows, "personal-data")
    # Two thirds of the windows hold a labelled span; the others show what else has digits.
    starts = F.sequence(F.lit(0), F.greatest(F.length("p.part") - WINDOW, F.lit(0)), F.lit(STRIDE))
    near = (rows.select("base", F.explode("parts").alias("p")).select("base", "p", F.explode(starts).alias("at"))
            .select("base", (F.col("p.start") + F.col("at")).alias("start"), F.substring("p.part", F.col("at") + 1, F.lit(WINDOW)).alias("part")))
    inside = F.filter("base", lambda s: (s.start < F.col("start") + WINDOW) & (s.end > F.col("start")))
    chosen = near.select("part", F.transform(inside, lambda s: F.array(s.kind, s.start - F.col("start"), s.end - F.col("start"))).alias("spans"))
    first = lambda found, count: chosen.where(found).distinct().orderBy(F.xxhash64("part"), "part").limit(count)
    windows = first(F.size("spans") > 0, sample * 2 // 3).union(first(F.size("spans") == 0, sample // 3)).collect()
    tagger = train_tagger([(w.part, w.spans) for w in windows]).rounded() if any(w.spans for w in windows) else None
    sent = docs.sparkSession.sparkContext.broadcast(tagger)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = sent.value
        for batch in batches:
            out = []
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("base", "failed", "parts"))))
            tagged = tag_stretches(tagger, [part["part"] for *_, parts in rows for part in parts]) if tagger else None
            for base, failed, parts in rows:
                found = [(s["kind"], s["start"], s["end"]) for s in base]
                taken = [span[1:] for span in found] + failed
                for part in parts if tagger else ():
                    for kind, start, end in next(tagged):
                        signed = (SIGNS if kind else WRITTEN_SIGNS).search(part["part"], start, end)
                        start, end = start + part["start"], end + part["start"]
                        if signed and end - start >= SHORTEST and not any(a < end and start < b for a, b in taken):
                            found.append((kind, start, end))
                out.append(as_spans(found))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("base"), pa.array(out, spans_type())],
                                             names=["key", "base", "spans"])

    return rows.mapInArrow(add, f"key {kind}, base {SPANS}, spans {SPANS}").withColumnRenamed("key", key)


def spans_type() -> pa.DataType:
    return pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))


def as_spans(found: list[tuple[int, int, int]]) -> list[dict[str, int]]:
    return [dict(zip(("kind", "start", "end"), span)) for span in sorted(found)]
