"""Personal data in documents: fixed patterns, completed by a skip-chain model.

Patterns find mail addresses, IP addresses, card and phone numbers. Writers
repeat such data in other forms, though: a phone number without its country
code, an address with a detached part. A conditional random field labels the
tokens that hold a digit or an at sign; a proven mention counts as one token.
Neighbouring tokens are linked, and so
are distant ones that are equal or end in the same digits; loopy message
passing then carries a label from a mention that a pattern proves to those it
misses. Whatever the patterns found stays.

The field's weights are learned by pseudo-likelihood on a bounded sample. To the
texts in it, some of the proven mentions are added once more in forms that the
patterns miss, with their label, and as many numbers of the same look that nobody
has mentioned, without one. So the field learns that it is the link to a proven
mention that tells a repeated number from any other.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.learning import fit

KINDS = ("email", "ip", "card", "phone")
#: Documents to learn from, at most, and the chance a label needs to become a span.
SAMPLE = 4000
CERTAIN = 0.75
STEPS = 1000
ROUNDS = 12
#: How numbers are written without a prefix: lengths of their groups, and what stands between them.
PHONE_FORMS = (((3, 3, 4), "-"), ((3, 3, 4), "."), ((3, 7), "-"), ((5, 5), "-"), ((10,), ""))
CARD_FORMS = (((4, 4, 4, 4), "."), ((4, 4, 4, 4), "/"), ((4, 12), "."))

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[^0-9]+")
MARK = re.compile(r"[0-9@]")
SPACE = re.compile(r"\s|$")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    double = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in double)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Start, kind and end of what the patterns find, by start and then kind."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            out.append((start, 0, last))
        at = text.find("@", last)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.group().split(".")):
            out.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = DIGITS.sub("", m.group())
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(DIGITS.sub("", m.group())) <= 15:
                out.append((m.start(), 3, m.end()))
    return sorted(out)


def marked_tokens(text: str) -> list[tuple[int, int]]:
    """Start and end of the tokens between white space that hold a digit or an at sign."""
    out, last, m = [], 0, MARK.search(text)
    while m:
        start = m.start()
        while start > last and not text[start - 1].isspace():
            start -= 1
        last = SPACE.search(text, m.end()).start()
        out.append((start, last))
        m = MARK.search(text, last)
    return out


def whole_tokens(tokens: list[tuple[int, int]], spans: list[Span]) -> list[tuple[int, int]]:
    """The tokens, with all that a span touches as one."""
    out, k = [], 0
    for a, b in tokens:
        while k < len(spans) and spans[k][2] <= a:
            k += 1
        if out and k < len(spans) and spans[k][0] < out[-1][1]:
            out[-1] = out[-1][0], b
        else:
            out.append((a, b))
    return out


def linked_to(known: np.ndarray, skip: list[tuple[int, int]]) -> set[int]:
    """Tokens that skip links connect to a proven mention, directly or through others."""
    out, size = set(np.flatnonzero(known).tolist()), -1
    while size != len(out):
        size = len(out)
        for pair in [*skip, *reversed(skip)]:
            if out.intersection(pair):
                out.update(pair)
    return out


def token_features(token: str) -> list[float]:
    """The shape of a token: what it holds besides digits, and how many digits."""
    digits = sum(c.isdigit() for c in token)
    return [1.0, "@" in token, token.count(".") == 3, token.startswith("+"), digits >= 4, digits >= 7,
            digits >= 13, any(map(str.isalpha, token)), "." in token, "-" in token or "(" in token]


def links(text: str, tokens: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Links between neighbours, and skip links from a token to the last similar one before it."""
    near = [(i, i + 1) for i in range(len(tokens) - 1) if tokens[i + 1][0] - tokens[i][1] <= 1]
    skip, seen = [], {}
    for i, (a, b) in enumerate(tokens):
        token = text[a:b].strip(".,;:!?()\"'").lower()
        digits = DIGITS.sub("", token)
        for key in {token, digits[-7:] if len(digits) >= 7 and not any(map(str.isalpha, token)) else token}:
            if key in seen and seen[key] != i:
                skip.append((seen[key], i))
            seen[key] = i
    return near, skip


def proven(spans: list[Span], tokens: list[tuple[int, int]]) -> np.ndarray:
    """Label of each token by the patterns: 0 for none, else the kind's number plus one."""
    out, k = np.zeros(len(tokens), int), 0
    for i, (a, b) in enumerate(tokens):
        while k < len(spans) and max(s[2] for s in spans[k:k + 1]) <= a:
            k += 1
        for start, kind, end in spans[k:k + 4]:
            if start < b and end > a:
                out[i] = kind + 1
                break
    return out


def _written_anew(digits: str, kind: int, draw: random.Random) -> str:
    """The last digits of a phone or card number in another form."""
    sizes, between = draw.choice(PHONE_FORMS if KINDS[kind] == "phone" else CARD_FORMS)
    digits, groups = digits[-sum(sizes):], []
    for size in sizes:
        groups.append(digits[:size])
        digits = digits[size:]
    return between.join(groups)


def with_repeats(text: str, spans: list[Span], draw: random.Random) -> tuple[str, list[Span]]:
    """A text with its phone and card numbers repeated in other forms among unrelated numbers, and all spans."""
    spans = list(spans)
    for start, kind, end in spans[:8]:
        digits = DIGITS.sub("", text[start:end])
        if KINDS[kind] not in ("phone", "card") or len(digits) < 10:
            continue
        other = "".join(draw.choices("0123456789", k=len(digits)))
        for number, known in draw.sample([(digits, True), (other, False)], 2):
            text += draw.choice([" ", " or ", ", again: ", ". No. "])
            form = _written_anew(number, kind, draw)
            if known:
                spans.append((len(text), kind, len(text) + len(form)))
            text += form
    return text, spans


def train(texts: list[str], _labels: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of shapes, neighbour links and skip links, by maximum pseudo-likelihood."""
    size = len(KINDS) + 1
    shapes, near_seen, skip_seen, labels = [], [], [], []
    draw = random.Random(len(texts))
    for text in texts:
        base = pattern_spans(text)
        text, spans = with_repeats(text, base, draw)
        tokens = whole_tokens(marked_tokens(text), base)
        y = proven(spans, tokens)
        around = np.zeros((2, len(tokens), size))
        for kind, pairs in enumerate(links(text, tokens)):
            for i, j in pairs:
                around[kind, i, y[j]] += 1
                around[kind, j, y[i]] += 1
        shapes += [token_features(text[a:b]) for a, b in tokens]
        near_seen.append(around[0])
        skip_seen.append(around[1])
        labels.append(y)
    n = len(token_features(""))
    if not shapes:
        return np.zeros((n, size)), np.zeros((size, size)), np.zeros((size, size))
    x = np.hstack([np.array(shapes, float), np.vstack(near_seen), np.vstack(skip_seen)])
    y, w = np.concatenate(labels), np.zeros((n + 2 * size, size))
    for _ in range(STEPS):
        odds = x @ w
        chance = np.exp(odds - odds.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        chance[np.arange(len(y)), y] -= 1
        w -= x.T @ chance / len(y) + 1e-5 * w
    near, skip = w[n:n + size], w[n + size:]
    return w[:n], (near + near.T) / 2, (skip + skip.T) / 2


def marginals(alone: np.ndarray, pairs: list[tuple[int, int]], potentials: np.ndarray) -> np.ndarray:
    """Chance of each label per token after loopy message passing, damped by half."""
    if pairs:
        a, b = np.array(pairs).T
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
        both = np.exp(np.concatenate([potentials, potentials.transpose(0, 2, 1)]))
        message = np.full((len(source), alone.shape[1]), 1 / alone.shape[1])
    belief = alone
    for _ in range(ROUNDS if pairs else 0):
        belief = alone.copy()
        np.add.at(belief, target, np.log(message))
        sent = belief[source] - np.log(message[back])
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        new = np.einsum("ek,ekl->el", sent, both)
        message = 0.5 * message + 0.5 * new / new.sum(axis=1, keepdims=True)
        message = np.maximum(message, 1e-12)
    chance = np.exp(belief - belief.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def added_spans(text: str, base: list[Span], model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[Span]:
    """Spans of tokens that no pattern covers but the model labels with certainty.

    Only tokens linked to a proven mention, directly or through others, can gain a label.
    """
    if not base:
        return []
    tokens = whole_tokens(marked_tokens(text), base)
    known = proven(base, tokens)
    near, skip = links(text, tokens)
    if known.all() or not skip:
        return []
    shape, near_w, skip_w = model
    alone = np.array([token_features(text[a:b]) for a, b in tokens], float) @ shape
    alone[known > 0] = -30.0
    alone[known > 0, known[known > 0]] = 0.0
    chance = marginals(alone, near + skip, np.array([near_w] * len(near) + [skip_w] * len(skip)))
    linked = linked_to(known, skip)
    out = []
    for i in np.flatnonzero((known == 0) & (chance[:, 1:].max(axis=1) >= CERTAIN)):
        if int(i) in linked:
            a, b = tokens[i]
            token = text[a:b]
            a += len(token) - len(token.lstrip(".,;:!?(\"'"))
            b -= len(token) - len(token.rstrip(".,;:!?)\"'"))
            if a < b:
                out.append((a, int(chance[i, 1:].argmax()), b))
    return out


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame, most: int = SAMPLE) -> DataFrame:
    """Personal data of every row of ``docs``.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``
    (found by the patterns), ``base_sha256`` (of the patterns' spans as
    written below), ``spans`` (all spans as ``kind:start:end``, by start and
    then kind, joined by commas) and ``n_added`` (those the model added). A
    null text counts as empty. Other columns are not read.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    holding = texts.where(F.col("text").rlike("[0-9]{2}|@"))
    share = min(1.0, most / max(1, holding.count()))
    drawn = holding.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    model = fit(drawn.withColumn("label", F.lit(0)), train)

    @F.pandas_udf("n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
                  "spans string, n_added bigint")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base = pattern_spans(text)
            more = added_spans(text, base, model)
            kinds = [kind for _, kind, _ in base]
            rows.append((*(kinds.count(k) for k in range(len(KINDS))),
                         sha256(written(base).encode()).hexdigest(), written(base + more), len(more)))
        return pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])

    return texts.select("doc_id", find("text").alias("f")).select("doc_id", "f.*")
