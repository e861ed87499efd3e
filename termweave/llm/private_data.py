"""Find personal data: strict formats, and what a boosted model adds to them.

E-mail addresses, IP addresses, card numbers and phone numbers in their plain
written form always count. Wider generators then propose spans that may be the
same data in another form: an address with "(at)", a phone number without its
country code, a card number with odd separators, an IPv6 address. Boosted trees
judge each proposal by its format and by the words around it, and it counts
where its score passes the threshold of its kind.

The model is learned from sentences that are made up here, private and harmless
ones alike; a third of them is kept out of learning, and each kind's threshold
is the lowest score above which almost all of those are private. It is a
few hundred numbers, so texts are searched and redacted where they are read and
nothing is shuffled.

Positions are code points. A null text is empty and has no spans. Overlapping
proposals are settled by score, and none overlaps a span of the strict formats.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

KINDS = ("email", "ip", "card", "phone")
EXAMPLES = 3000  # made-up sentences, a third of them for the thresholds
PRECISION = 0.98
CONTEXT = 48  # characters looked at before a span

# Runs are entered at their first character only, so that a long run without
# an "@" or a dot is read once. Patterns begin with the character that starts a
# match and look back after it: the search then skips all others quickly.
_LOCAL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL_HERE, _EMAIL = re.compile(_LOCAL), re.compile(rf"(?<![A-Za-z0-9._%+-]){_LOCAL}")
_IP = re.compile(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_AT = re.compile(r"(?:at|At|AT)(?=[\s\])}>])|@")
OPENING, CLOSING = tuple("[({< \t\n"), tuple("])}> \t\n")  # around an "at"
_NAME_BEFORE = re.compile(r"[A-Za-z0-9][A-Za-z0-9._+-]*\Z")
_HOST_AFTER = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\s?[\[({<]\s?dot\s?[\])}>]\s?|\sdot\s|\.)[A-Za-z0-9-]{2,63}){1,4}", re.IGNORECASE)
_NUMBER = re.compile(r"[0-9](?<![0-9A-Za-z.,].)(?:[\x20()./-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])")
_HEX_GROUPS = re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")

# Words that tell what a number near them is, in English, German, French and Spanish.
CUES = {
    "phone": "phone tel call telephone mobile fax cell whatsapp telefon anrufen ruf handy appelez portable teléfono llame móvil",
    "email": "mail email e-mail write contact reach schreiben kontakt écrivez courriel contactez correo escriba contacto",
    "card": "card visa mastercard credit debit payment pay karte kreditkarte zahlung carte paiement tarjeta pago",
    "ip": "ip host server login address client adresse serveur servidor dirección",
    "harmless": "isbn version release order invoice page part date time no nr id ref article bestellung rechnung seite commande facture pedido factura página price total",
}
_CUES = {name: frozenset(words.split()) for name, words in CUES.items()}
_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)?")


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of everything in one of the plain formats."""
    found, at = [], 0
    while "@" in text and (m := _EMAIL_HERE.match(text, at) or _EMAIL.search(text, at)):
        found.append(("email", m.start(), m.end()))
        at = m.end()
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m.group().split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m.group())) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    return found


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that could be personal data in another form; they may overlap."""
    for m in _AT.finditer(text):
        low, high = m.span()
        while m.start() - low < 3 and text[low - 1 : low] in OPENING:
            low -= 1
        while high - m.end() < 3 and text[high : high + 1] in CLOSING:
            high += 1
        if m.group() != "@" and low == m.start():
            continue
        before, after = _NAME_BEFORE.search(text, max(0, low - 64), low), _HOST_AFTER.match(text, high)
        if before and after:
            yield "email", before.start(), after.end()
    for m in _NUMBER.finditer(text):
        size, start = len(_digits(m.group())), m.start() - (text[m.start() - 1 : m.start()] == "(")
        if size <= 15:
            yield "phone", start, m.end()
        if size >= 13:
            yield "card", start, m.end()
    if ":" in text:
        for m in _HEX_GROUPS.finditer(text):
            yield "ip", m.start(), m.end()


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a span, and cues in the words just before it."""
    value, digits = text[start:end], _digits(text[start:end])
    groups = [len(g) for g in re.split(r"\D+", value) if g]
    words = [w.lower() for w in _WORD.findall(text, max(0, start - CONTEXT), start)][-5:]
    before, after = text[start - 1 : start], text[end : end + 1]
    return [
        *(float(kind == k) for k in KINDS),
        float(len(value)), float(len(digits)), float(len(groups)), float(max(groups, default=0)), float(min(groups, default=0)),
        *(float(value.count(c)) for c in " -./():"),
        float(digits.startswith("0")), float(digits[:2] in ("19", "20")), float(digits.startswith("97")),
        float(len(digits) > 1 and luhn(digits)), float(len(set(digits))),
        float("dot" in value.lower()), float(bool(re.search(r"[\[({<]\s?at", value, re.IGNORECASE))), float(sum(c in "abcdefABCDEF" for c in value)),
        float(before in "#$€£=_%" if before else 0), float(after in "%€$£°" if after else 0),
        *(float(any(w in cues for w in words)) for cues in _CUES.values()),
    ]


def made_up_sentence(rng: random.Random) -> tuple[str, int, int, bool]:
    """A sentence with a value in it, where the value stands, and whether it is
    private. All names, numbers and hosts are invented."""

    def number(*groups: int, joint: str = "") -> str:
        return joint.join("".join(rng.choice("0123456789") for _ in range(g)) for g in groups)

    def word(low: int = 2, high: int = 9) -> str:
        return "".join(rng.choice("aeiou" if i % 2 else "bcdlmnprst") for i in range(rng.randint(low, high)))

    def card() -> str:
        body = "4" + number(14)
        return body + next(d for d in "0123456789" if luhn(body + d))

    at, dot = rng.choice([(" at ", " dot "), ("(at)", "."), (" [at] ", " [dot] "), ("[at]", "[dot]"), (" (at) ", " (dot) "), (" @ ", ".")])
    private = {
        "phone": lambda: rng.choice([f"({number(3)}) {number(3, 4, joint='-')}", number(3, 3, 4, joint=rng.choice("-. ")), "0" + number(3, 7, joint=rng.choice(" /-")), "0" + number(2, 3, 2, 2, joint=" ")]),
        "email": lambda: f"{word()}{rng.choice(['', '.', '_'])}{word()}{at}{word(4)}{dot}{rng.choice(['com', 'org', 'net', 'de', 'fr', 'es'])}",
        "card": lambda: rng.choice([". ".strip(), "/", ".", "  "]).join(re.findall("....", card())),
        "ip": lambda: ":".join(f"{rng.randrange(1 << 16):x}" for _ in range(8)),
    }
    harmless = [
        lambda: f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", lambda: f"{rng.randint(10, 28)}.{rng.randint(10, 12)}.{rng.randint(1900, 2030)}",
        lambda: f"{rng.randint(1900, 1999)}-{rng.randint(2000, 2030)}", lambda: f"97{rng.choice('89')}-{number(1, 2, 6, 1, joint='-')}", lambda: number(rng.randint(7, 19)),
        lambda: f"{rng.randint(1, 9)}.{number(3, 3, joint='.')}", lambda: f"{rng.randint(10, 23)}:{rng.randint(10, 59)}:{rng.randint(10, 59)}", lambda: f"{word()} at {word(4)}.{word(2, 3)}",
        lambda: number(4, 4, joint="/"), lambda: ":".join(number(2) for _ in range(6)), lambda: number(2, 2, 2, 2, joint=" "),
    ]
    is_private = rng.random() < 0.5
    kind = rng.choice(KINDS)
    value = private[kind]() if is_private else rng.choice(harmless)()
    cue = rng.choice(sorted(_CUES[kind if is_private else "harmless"])) if rng.random() < 0.6 else word()
    if not is_private and rng.random() < 0.1:
        cue = rng.choice(sorted(_CUES[kind]))
    before = " ".join(word() for _ in range(rng.randint(0, 6))) + f" {cue}{rng.choice([' ', ': ', '. '])}"
    return before + value + rng.choice(["", ".", ",", f" {word()} {word()}"]), len(before), len(before) + len(value), is_private


def examples(seed: int = 0, count: int = EXAMPLES) -> list[tuple[str, list[float], float]]:
    """Kind, features and label of the proposals in made-up sentences."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        text, low, high, private = made_up_sentence(rng)
        for kind, start, end in proposals(text):
            rows.append((kind, features(text, kind, start, end), float(private and start < high and end > low)))
    return rows


@dataclass
class Model:
    """Trees as nested (feature, threshold, left, right) with numbers as
    leaves, their weights, and the threshold of each kind."""

    trees: list
    weights: list[float]
    thresholds: dict[str, float]

    def score(self, row: list[float]) -> float:
        total = 0.0
        for node, weight in zip(self.trees, self.weights, strict=True):
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += weight * node
        return total


def _tree(node) -> tuple | float:
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def fit_model(spark: SparkSession, seed: int = 0) -> Model:
    """Boosted trees from two thirds of the made-up examples, thresholds from
    the rest: for each kind the lowest score above which at least ``PRECISION``
    of them are private."""
    rows = examples(seed)
    learn, held = rows[: 2 * len(rows) // 3], rows[2 * len(rows) // 3 :]
    table = spark.createDataFrame([(x, y) for _, x, y in learn], "x array<double>, label double").coalesce(1)
    boosted = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=seed).fit(table.select("label", array_to_vector("x").alias("features")))
    model = Model([_tree(t._call_java("rootNode")) for t in boosted.trees], list(boosted.treeWeights), {})
    for kind in KINDS:
        scored = sorted(((model.score(x), y) for k, x, y in held if k == kind), reverse=True)
        model.thresholds[kind], private = float("inf"), 0.0
        for i, (score, label) in enumerate(scored, 1):
            private += label
            last = i == len(scored) or scored[i][0] < score
            if last and score > 0 and private >= PRECISION * i:
                model.thresholds[kind] = score
    return model


def private_spans(text: str, model: Model) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether it is in a strict format, by start and kind."""
    strict = strict_spans(text)
    taken, found = [(a, b) for _, a, b in strict], [(k, a, b, True) for k, a, b in strict]
    scored = ((model.score(features(text, *p)), p) for p in proposals(text))
    for _, (kind, start, end) in sorted((s for s in scored if s[0] >= model.thresholds[s[1][0]]), key=lambda s: (-s[0], s[1])):
        if all(end <= a or b <= start for a, b in taken):
            taken.append((start, end))
            found.append((kind, start, end, False))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """The text with every span replaced by its kind, overlapping ones once."""
    out, at = [], 0
    for kind, start, end, _ in spans:
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_private_data(docs: DataFrame, model: Model | None = None, with_text: bool = True, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``spans`` (kind, start, end, strict) and ``redacted``, the
    text without them (null unless ``with_text``)."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model or fit_model(spark))
    id_type = to_arrow_type(docs.schema[id_col].dataType)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [private_spans(text, shared.value) for text in texts]
            spans = [[dict(zip(("kind", "start", "end", "strict"), s, strict=True)) for s in row] for row in found]
            redacted = [redact(text, row) if with_text else None for text, row in zip(texts, found, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(id_type), pa.array(spans, pa.list_(span)), pa.array(redacted, pa.string())], ["doc_id", "spans", "redacted"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,strict:boolean>>, redacted string")
