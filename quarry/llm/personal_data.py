"""Finding personal data in texts: e-mail and IP addresses, card and phone numbers, and secrets such as access tokens.

Spans that meet a kind's full definition count always. Others only look like one: a card
number with a wrong check digit, a phone number without its country. Secrets have no
definition; any long value after a name and a sign may be one. For all these, several
labelers vote on every candidate of the corpus: the definition (for secrets, a mix of letters
and digits), a gazetteer of known endings and prefixes, the words before it, and its shape.
Expectation-maximisation over the counts of each kind's vote patterns estimates how reliable
each labeler is for that kind, without labelled data. The resulting probabilities train the
final span classifier, a weight for each vote and each neighbouring character. Everything
runs in Spark's own expressions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import write_version

KINDS = ("email", "ip", "card", "phone", "secret")

# Repeats are possessive (``++``) and start at the edge of a run, which changes no match
# and keeps the time on long runs of letters or digits in proportion to their length.
_LOCAL = r"A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
LOCAL_PHONE = r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}(?![0-9])"
SECRET = r"(?<=[=:][ \t]{0,3}[\"']?)(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
MAY_HOLD_SECRET = r"[=:][ \t]{0,3}[\"']?[A-Za-z0-9+/_-]{16}"

_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)"
IP_IN_RANGE = rf"^(?:{_BYTE}\.){{3}}{_BYTE}$"

GAZETTEER = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|nl|eu)$",
    "ip": r"^(?:10|127|172|192)\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\(?(?:\+1|\+33|\+34|\+44|\+49|800|888)",
    "secret": r"^(?:(?:sk|pk|rk)[-_]|gh[pousr]_|glpat-|xox[a-z]-|AKIA|AIza|eyJ|(?i:[0-9a-f]{32,}+)$)",
}
"""Known endings and beginnings: common domains, private networks, card issuers, country and toll-free codes, issuers of tokens and plain hexadecimal keys."""

CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|contact|write to|correo)\W*$",
    "ip": r"(?i)\b(?:ip|host|server|address)\W*$",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|karte|tarjeta|carte)\W*$",
    "phone": r"(?i)\b(?:tel|phone|call|fax|mobile|telefon|téléphone|teléfono)\W*$",
    "secret": r"(?i)(?:token|secret|passw(?:or)?d|pwd|credential|auth|api.?key|access.?key|private.?key)[\w-]*[\"']?\s*[=:]\s*[\"']?$",
}
"""Words that announce personal data."""

SHAPE = {
    "email": r"^[A-Za-z].*@",
    "ip": r"^(?:(?:0|[1-9][0-9]*)(?:\.|$)){4}$",
    "card": r"^(?:[0-9]{15,16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})$",
    "phone": r"[ ().-].*[ .-]",
    "secret": r"^[A-Za-z0-9]{20,}$",
}
"""The ways in which people usually write each kind."""

LABELERS = ("definition", "gazetteer", "context", "shape")
TRUSTED_AT_FIRST = {"secret": "context"}
"""The labeler that the estimates start from: the definition, but for kinds without one."""

ROUNDS = 8


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: array of (start, end, value, before, after), in code points.

    ``before`` has up to 30 characters in front of the match, back to the previous one;
    ``after`` the character behind it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    empty = F.expr("cast(array() AS array<struct<start: int, end: int, value: string, before: string, after: string>>)")

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        before, after = F.substring(pair["gap"], -30, 30), F.substring(pair["next"], 1, 1)
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), before.alias("before"), after.alias("after"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def placed(both: Column) -> Column:
        values, between = both["found"], both["gaps"]
        pairs = F.arrays_zip(values.alias("value"), F.slice(between, 1, F.size(values)).alias("gap"), F.slice(between, 2, F.size(values)).alias("next"))
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda done: done["spans"])

    # The text is split only where something was found.
    both = F.transform(F.array(found), lambda f: F.struct(f.alias("found"), F.when(F.size(f) > 0, gaps).alias("gaps")))
    return F.when(F.size(both[0]["found"]) > 0, F.transform(both, placed)[0]).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _check_digit_fits(digits: Column) -> Column:
    """Luhn's rule: every second digit from the right counts double, with its digits summed."""
    reversed_digits = F.split(F.reverse(digits), "")

    def worth(digit: Column, i: Column) -> Column:
        n = F.coalesce(digit.try_cast("int"), F.lit(0))
        return F.when(i % 2 == 0, n).otherwise(2 * n - F.when(n > 4, 9).otherwise(0))

    return F.aggregate(F.transform(reversed_digits, worth), F.lit(0), lambda total, n: total + n) % 10 == 0


def _fits(kind: str, value: Column) -> Column:
    """Whether a match meets the kind's full definition."""
    length = F.char_length(_digits(value))
    if kind == "ip":
        return value.rlike(IP_IN_RANGE)
    if kind == "secret":
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    if kind == "card":
        return length.between(13, 19) & _check_digit_fits(_digits(value))
    return length.between(9, 15) if kind == "phone" else F.lit(True)


def _voted(kind: str, spans: Column, meets_definition: bool | None = None) -> Column:
    """Spans with the labelers' votes and the neighbouring characters' classes."""

    def judge(span: Column) -> Column:
        definition = _fits(kind, span["value"]) if meets_definition is None else F.lit(meets_definition)
        votes = [definition, span["value"].rlike(GAZETTEER[kind]), span["before"].rlike(CONTEXT[kind]), span["value"].rlike(SHAPE[kind])]
        features = [F.concat(F.lit(f"{kind} {name} "), v.cast("string")) for name, v in zip(LABELERS, votes)]
        for name, c in (("before", F.substring(span["before"], -1, 1)), ("after", span["after"])):
            sort = F.when(c == "", "edge").when(c.rlike(r"\s"), "white").when(c.rlike(r"[\p{L}\p{N}]"), "word").otherwise("mark")
            features.append(F.concat(F.lit(f"{kind} {name} "), sort))
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (F.lit(False) if kind == "secret" else definition).alias("certain"),
            F.array(*[v.cast("int") for v in votes]).alias("votes"),
            F.array(F.lit(kind), *features).alias("features"),
        )

    return F.transform(spans, judge)


def candidates(documents: DataFrame) -> DataFrame:
    """Everything in ``text`` that may be personal data: doc_id and spans (array of struct), stored without the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = documents.select(
        "doc_id",
        _matches(text, EMAIL).alias("email"),
        _matches(text, IP).alias("ip"),
        F.filter(_matches(text, CARD), lambda s: F.char_length(_digits(s["value"])).between(13, 19)).alias("card"),
        _matches(text, PHONE).alias("phone"),
        _matches(text, LOCAL_PHONE).alias("local_phone"),
        _matches(F.when(text.rlike(MAY_HOLD_SECRET), text).otherwise(""), SECRET).alias("secret"),
    )
    # A local number inside another candidate is no candidate of its own.
    others = F.concat("email", "ip", "card", "phone")
    alone = F.filter("local_phone", lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))
    found = [_voted(kind, F.col(kind)) for kind in KINDS] + [_voted("phone", alone, meets_definition=False)]
    return write_version(spans.select("doc_id", F.concat(*found).alias("spans")), "personal_data_candidates")


Weights = tuple[float, list[tuple[float, float]]]
"""The log-odds of personal data before any vote, and for each labeler what its No and its Yes add."""


def _odds(weights: dict[int, Weights]) -> Column:
    """Log-odds of a span with ``kind`` and ``votes``."""
    odds = F.lit(0.0)
    for kind, (base, labelers) in weights.items():
        of_kind = F.lit(base)
        for i, (no, yes) in enumerate(labelers):
            of_kind = of_kind + F.when(F.col("votes")[i] == 1, yes).otherwise(no)
        odds = F.when(F.col("kind") == kind, of_kind).otherwise(odds)
    return odds


def labeler_weights(found: DataFrame) -> dict[int, Weights]:
    """Estimate the labelers of each kind by expectation-maximisation over all candidates.

    Each round is one aggregation over the counts of the vote patterns, 2^4 rows at most for
    each kind.
    """
    spans = found.select(F.explode("spans").alias("span")).select("span.kind", "span.votes")
    patterns = write_version(spans.groupBy("kind", "votes").agg(F.count("*").alias("n")), "personal_data_votes").coalesce(1)
    trusted = [LABELERS.index(TRUSTED_AT_FIRST.get(kind, "definition")) for kind in KINDS]
    weights = {k: (0.0, [(-2.0, 2.0) if i == first else (0.0, 0.5) for i in range(len(LABELERS))]) for k, first in enumerate(trusted)}
    for _ in range(ROUNDS):
        real = F.col("n") / (1 + F.exp(-_odds(weights)))
        sums = [F.sum(real), F.sum(F.col("n") - real)]
        for i in range(len(LABELERS)):
            sums += [F.sum(real * F.col("votes")[i]), F.sum((F.col("n") - real) * F.col("votes")[i])]
        for kind, yes_real, yes_other, *said in patterns.groupBy("kind").agg(*sums).collect():  # a row for each kind
            labelers = []
            for real_yes, other_yes in zip(said[::2], said[1::2]):
                p, q = (real_yes + 1) / (yes_real + 2), (other_yes + 1) / (yes_other + 2)
                labelers.append((log((1 - p) / (1 - q)), log(p / q)))
            weights[kind] = (log((yes_real + 1) / (yes_other + 1)), labelers)
    return weights


def span_classifier(found: DataFrame) -> dict[str, float]:
    """Weights of the features of a span, trained on the labelers' joint opinion.

    A kind is a feature of its own, with the log-odds of its spans; the others add to it.
    """
    spans = found.select(F.explode("spans").alias("span")).select("span.*")
    real = 1 / (1 + F.exp(-_odds(labeler_weights(found))))
    rows = spans.select(real.alias("real"), F.explode("features").alias("feature")).groupBy("feature").agg(F.sum("real"), F.sum(1 - F.col("real"))).collect()
    sums = {feature: (real + 1, other + 1) for feature, real, other in rows}  # 17 features at most for each kind

    def weight(feature: str) -> float:
        kind, (real, other) = feature.partition(" ")[0], sums[feature]
        if feature == kind:
            return log(real / other)
        return log(real / (sums[kind][0] + 1)) - log(other / (sums[kind][1] + 1))

    return {feature: weight(feature) for feature in sums}


def find_personal_data(documents: DataFrame, min_probability: float = 0.9) -> DataFrame:
    """Personal data in every text: doc_id and spans, an array of (kind, start, end, certain).

    Spans are sorted by kind (a number in ``KINDS``) and start; positions count code
    points, the end excluded. ``certain`` spans meet their kind's definition; the others
    have at least ``min_probability`` by the span classifier. NULL texts have none. There
    is a row for each input row.
    """
    found = candidates(documents)
    weights = span_classifier(found) or {"none": 0.0}
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    least = log(min_probability / (1 - min_probability))

    def kept(span: Column) -> Column:
        worth = F.transform(span["features"], lambda f: F.coalesce(F.try_element_at(table, f), F.lit(0.0)))
        return span["certain"] | (F.aggregate(worth, F.lit(0.0), lambda total, w: total + w) >= least)

    spans = F.transform(F.filter("spans", kept), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["certain"].alias("certain")))
    return found.select("doc_id", F.array_sort(spans).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
