"""Secrets in documents: known forms, and strings of high entropy.

Besides assignments, access keys and long hexadecimal strings, any long token is
a candidate. A window slides over it; as one character leaves and one enters,
only their two counts change, which updates the window's Shannon entropy. A
token counts as a secret if its highest entropy passes the limit of its
character class and no rule of the allow list covers it. Where a known form is
part of a longer token, what lies before and after it is measured on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in order: the pattern, its group that is measured and the least length of that group.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Windows of a token that are slid over in one go; a longer token is measured stretch by stretch.
STRETCH = 256
#: Character classes in order, the pattern of their tokens and the least entropy in bits.
CLASSES = {"hex": (r"^[0-9a-fA-F]+$", 3.0), "upper": (r"^[A-Z0-9]+$", 3.5), "mixed": (r"^.+$", 3.7)}
#: Tokens that are no secrets however random they look: words, numbers, identifiers, paths and examples.
ALLOWED = (r"^[A-Za-z/_=-]+$", r"^[0-9_=/+-]+$", r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
           r"^(/[A-Za-z0-9_-]+)+/?$", 
           r"^(?:(?:[A-Z]*+[a-z]{2,}+|As|At|By|Id|In|Is|It|No|Of|On|Or|To|Up)[0-9]{0,4}+[_/=+-]*+)++$", r"(?i)example|sample|placeholder|0123456789|abcdefgh")

#: Matches that are placed in one go.
RUN = 128
_SPAN = "struct<start:int,stop:int,kind:int>"


def _matches(pattern: str, group: int) -> Column:
    """Each match of a pattern in ``text``, its group and what stands between it and the match before."""
    found, pieces = F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.split("text", pattern, -1)
    parts = F.arrays_zip(found.alias("match"), F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("group"),
                         F.slice(pieces, 1, F.size(found)).alias("before"))
    return F.when(F.col("text").rlike(pattern), parts).otherwise(
        F.array().cast("array<struct<match:string,group:string,before:string>>"))


def _located(matches: str, kind: int, least: int, with_token: bool = False) -> str:
    """SQL for the spans of the column ``matches`` whose group is long enough; ``with_token`` adds the match itself.

    Running sums of the pieces' lengths place each match. They are taken in runs of RUN
    matches, as appending to one long array would copy it each time.
    """
    runs = f"transform(sequence(0, size({matches}) - 1, {RUN}), i -> slice({matches}, i + 1, {RUN}))"
    widths = f"transform({runs}, r -> aggregate(r, 0, (n, m) -> n + length(m.before) + length(m.match)))"
    starts = f"aggregate({widths}, array(0), (s, w) -> concat(s, array(element_at(s, -1) + w)))"
    token = ", 'token', m.match" if with_token else ""
    empty = f"cast(array() as array<{_SPAN[:-1]}{',token:string' if with_token else ''}>>)"
    at = "s.at + length(m.before)"
    step = (f"named_struct('at', {at} + length(m.match), 'spans', if(length(m.group) < {least}, s.spans, concat(s.spans, "
            f"array(named_struct('start', {at}, 'stop', {at} + length(m.match), 'kind', {kind}{token})))))")
    placed = (f"flatten(transform(arrays_zip({runs}, slice({starts}, 1, size({runs}))), "
              f"r -> aggregate(r.`0`, named_struct('at', r.`1`, 'spans', {empty}), (s, m) -> {step}, s -> s.spans)))")
    return f"if(size({matches}) = 0, {empty}, {placed})"


def _count(text: str, character: str) -> str:
    return f"(length({text}) - length(replace({text}, {character}, '')))"


def _weight(n: str) -> str:
    return f"({n} * log2(greatest({n}, 1)))"


def highest_entropy(token: str) -> str:
    """SQL for the highest Shannon entropy of any window of a token of WINDOW characters or more.

    It equals log2(WINDOW) less the sum of count * log2(count) over the window's
    characters, divided by WINDOW. That sum is carried from window to window.
    """
    first = f"substring({token}, 1, {WINDOW})"
    start = (f"aggregate(array_distinct(split({first}, '')), 0d, "
             f"(s, c) -> s + if(c = '', 0d, {_weight(_count(first, 'c'))}))")
    kept = f"substring({token}, i + 1, {WINDOW - 1})"
    out, new = f"substring({token}, i, 1)", f"substring({token}, i + {WINDOW}, 1)"
    left, entered = _count(kept, out), _count(kept, new)
    change = f"{_weight(left)} - {_weight(f'({left} + 1)')} + {_weight(f'({entered} + 1)')} - {_weight(entered)}"
    steps = f"if(length({token}) > {WINDOW}, sequence(1, length({token}) - {WINDOW}), cast(array() as array<int>))"
    least = (f"aggregate({steps}, named_struct('now', {start}, 'least', {start}), (s, i) -> named_struct("
             f"'now', s.now + {change}, 'least', least(s.least, s.now + {change})), s -> s.least)")
    return f"(log2({WINDOW}) - {least} / {WINDOW})"


def highest_entropy_of_any_length(token: str) -> str:
    """SQL for the same over stretches that share all but one window's characters, in time linear in their number."""
    stretches = (f"transform(sequence(1, length({token}) - {WINDOW - 1}, {STRETCH}), "
                 f"p -> substring({token}, p, {STRETCH + WINDOW - 1}))")
    return f"array_max(transform({stretches}, part -> {highest_entropy('part')}))"


def _is_secret(token: str) -> str:
    allowed = " or ".join(f"rlike({token}, r'{p}')" for p in ALLOWED)
    limit = " ".join(f"when rlike({token}, r'{p}') then {x}" for p, x in CLASSES.values())
    return f"case when {allowed} then false else {highest_entropy_of_any_length(token)} >= case {limit} end end"


def _unknown_parts() -> str:
    """SQL for the stretches of ``likely`` tokens outside all ``known`` spans, WINDOW characters or more each.

    Tokens and known spans are read once, in order of their starts. ``covered`` is how far
    the known spans reach, ``at`` how far the last token is settled. A character
    that joins a stretch to a known span isn't part of it: a slash in front would
    make any key look like a path.
    """
    part = "struct<start:int,stop:int,first:boolean,last:boolean,token:string>"
    events = (f"array_sort(concat(transform(known, k -> struct(k.start, k.stop, cast(null as string) as token)), "
              f"transform(likely, t -> struct(t.start, t.stop, t.token))))")

    def settled(stop: str) -> str:
        return (f"if({stop} - s.at < {WINDOW}, s.parts, concat(s.parts, array(named_struct('start', s.at, 'stop', {stop}, "
                f"'first', s.at = s.start, 'last', {stop} = s.stop, 'token', substring(s.token, s.at - s.start + 1, {stop} - s.at)))))")

    def state(start: str, stop: str, at: str, covered: str, token: str, parts: str) -> str:
        return f"named_struct('start', {start}, 'stop', {stop}, 'at', {at}, 'covered', {covered}, 'token', {token}, 'parts', {parts})"

    following = state("e.start", "e.stop", "greatest(e.start, s.covered)", "s.covered", "e.token", settled("s.stop"))
    known = state("s.start", "s.stop", "greatest(s.at, e.stop)", "greatest(s.covered, e.stop)", "s.token", settled("least(e.start, s.stop)"))
    cut = (f"aggregate({events}, {state('0', '0', '0', '0', 'string(null)', f'cast(array() as array<{part}>)')}, "
           f"(s, e) -> if(e.token is null, {known}, {following}), s -> {settled('s.stop')})")
    joins = lambda place: f"substring(p.token, {place}, 1) in ('+', '/', '_', '=', '-')"
    head, tail = f"if(not p.first and {joins('1')}, 1, 0)", f"if(not p.last and {joins('-1')}, 1, 0)"
    bare = (f"named_struct('start', p.start + {head}, 'stop', p.stop - {tail}, "
            f"'token', substring(p.token, 1 + {head}, p.stop - p.start - {head} - {tail}))")
    return (f"transform({cut}, p -> if(p.stop - p.start - {head} - {tail} >= {WINDOW}, {bare}, "
            f"named_struct('start', p.start, 'stop', p.stop, 'token', p.token)))")


def secret_spans(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to every row of ``docs``: start, stop and kind of each secret in ``text``.

    Places are in characters, the end excluded; kinds are those of FORMS and
    ``entropy``. Spans are ordered by start, then kind, and may overlap, but those
    found by entropy alone overlap no other. A null or empty text has none.
    Columns named ``spans`` are replaced.
    """
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    patterns = {**{name: form[:2] for name, form in FORMS.items()}, "token": (CANDIDATE, 0)}
    matched = marked.select("*", *[_matches(*form).alias(f"{name}_matches") for name, form in patterns.items()])
    forms = F.concat(*[F.expr(_located(f"{name}_matches", k, n)) for k, (name, (_, _, n)) in enumerate(FORMS.items())])
    likely = matched.select("row", "text", F.array_sort(forms).alias("known"),
                            F.expr(_located("token_matches", len(FORMS), WINDOW, with_token=True)).alias("likely"))
    tokens = likely.withColumn("tokens", F.expr(_unknown_parts()))
    found = F.expr(f"transform(filter(tokens, y -> {_is_secret('y.token')}), y -> struct(y.start as start, y.stop as stop, {len(FORMS)} as kind))")
    names = F.array(*[F.lit(k) for k in [*FORMS, "entropy"]])
    spans = F.transform(F.array_sort(F.concat("known", found)), lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), F.get(names, s["kind"]).alias("kind")))
    return tokens.withColumn("spans", spans).select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c.lower() != "spans"], "spans")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The same rows with every secret in ``text`` replaced by ``mark``; overlapping ones by one mark.

    Each run of RUN secrets is replaced in its own stretch of the text, from its first
    secret to that of the next run. ``reached`` is how far the secrets of earlier runs go.
    """
    runs = f"transform(sequence(0, size(spans) - 1, {RUN}), i -> slice(spans, i + 1, {RUN}))"
    reached = ("aggregate(runs, array(0), (s, r) -> concat(s, array(greatest(element_at(s, -1), "
               "array_max(transform(r, x -> x.stop))))))")
    step = ("named_struct('at', greatest(s.at, x.stop), 'text', if(x.start < s.at, s.text, "
            "concat(s.text, substring(r.part, s.at - r.start + 1, x.start - s.at), mark)))")
    cleaned = (f"array_join(transform(stretches, r -> aggregate(r.spans, named_struct('at', greatest(r.start, r.reached), 'text', ''), "
               f"(s, x) -> {step}, s -> concat(s.text, if(s.at < r.stop, substring(r.part, s.at - r.start + 1, r.stop - s.at), '')))), '')")
    found = secret_spans(docs)
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "spans"]
    cut = (found.select(F.struct(*others).alias("row"), "text", "spans", F.lit(mark).alias("mark"))
           .withColumn("runs", F.expr(f"if(size(spans) = 0, array(), {runs})"))
           .withColumn("begins", F.expr("concat(transform(runs, (r, i) -> if(i = 0, 0, r[0].start)), array(length(text)))"))
           .withColumn("reached", F.expr(reached))
           .withColumn("stretches", F.expr(
               "transform(runs, (r, i) -> named_struct('spans', r, 'start', begins[i], 'stop', begins[i + 1], 'reached', reached[i], "
               "'part', substring(text, begins[i] + 1, begins[i + 1] - begins[i])))")))
    text = F.when(F.size("spans") > 0, F.expr(cleaned)).otherwise(F.col("text"))
    return cut.withColumn("cleaned", text).select(
        *[F.col("cleaned").alias(c) if c.lower() == "text" else F.col(f"row.`{c}`") for c in docs.columns if c.lower() != "spans"])


def credentials_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts by kind, a digest of the known forms and all spans."""
    found = secret_spans(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    said = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in FORMS],
                        F.sha2(said(known), 256).alias("base_sha256"), said(F.col("spans")).alias("spans"))
