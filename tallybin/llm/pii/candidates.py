"""Extract candidate PII spans from text and compute their numeric features."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybin.functions.columns import index_of, map_lookup
from tallybin.llm.common.rows import let

KINDS = ("email", "ip", "card", "phone")

# Strict patterns. Possessive quantifiers and lookbehinds do not change the matches, but keep matching
# linear and avoid stack overflows on very long runs of letters or digits.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Cases the strict rules miss: obfuscated, international and national formats, and values merged with adjacent text.
LOOSE_PATTERNS = (
    ("email", r"(?<![\pL\pN._%+-])[\pL\pN._%+-]++@[\pL\pN-]++(?:\.[\pL\pN-]++)*+"),
    (
        "email",
        r"(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
    ),
    ("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    ("ip", r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?!\w)"),
    ("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    (
        "card",
        r"(?<![0-9.-])[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})(?![0-9])",
    ),
    (
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    (
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3} ?|0)[0-9]{1,4}(?:[ /-]?[0-9]{2,4}){2,4}(?![0-9]|\.[0-9])",
    ),
)

# Every candidate contains a match for its kind's prefilter, which is much cheaper to run than the full patterns.
PREFILTER_PATTERNS = {
    "email": r"@|at[\])]",
    "ip": r"[0-9:]",
    "card": r"[0-9]",
    "phone": r"[0-9]",
}

# Context keywords that indicate each kind of PII, and keywords that indicate a non-PII number.
CUES = {
    "email": "e-?mail|mail|write|contact|from|to",
    "ip": "ip|ipv4|ipv6|host|address|server|client|login",
    "card": "card|visa|mastercard|amex|credit|debit|payment",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|whatsapp|dial",
}
NEGATIVE_CUES = "order|invoice|isbn|serial|tracking|version|release|build|ref|reference|id|sku|part|ticket|total"

MIN_SPAN_LENGTH = 5
CONTEXT_CHARS = 32
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def candidates(text: Column) -> Column:
    """Return candidate spans of `text` with `kind`, `start`, exclusive `end` and `features`, or null if none match.

    Spans may overlap. `confirmed` marks a match of one of the `RULES` that also passes validation for its kind.
    """
    pattern_specs = [
        *((kind, rule, True) for kind, rule in RULES.items()),
        *((*x, False) for x in LOOSE_PATTERNS),
    ]
    prefilters = sorted(set(PREFILTER_PATTERNS.values()))

    def extract_spans(prefilter_hits: Column) -> Column:
        results = [
            F.when(
                prefilter_hits[prefilters.index(PREFILTER_PATTERNS[kind])]
                & text.rlike(pattern),
                F.struct(
                    F.lit(kind).alias("kind"),
                    F.lit(is_rule).alias("is_rule"),
                    F.regexp_extract_all(text, F.lit(pattern), 0).alias("matches"),
                    F.split(text, pattern).alias("gaps"),
                ),
            )
            for kind, pattern, is_rule in pattern_specs
        ]
        return F.flatten(
            F.transform(
                F.filter(F.array(results), lambda result: result.isNotNull()),
                _locate_matches,
            )
        )

    def featurize_spans(spans: Column) -> Column:
        featurized = let(
            encode_utf32(text),
            lambda utf32: F.transform(spans, lambda x: _featurize_span(x, utf32)),
        )
        return F.when(F.size(spans) > 0, featurized)

    return let(
        let(
            F.array([text.rlike(prefilter) for prefilter in prefilters]), extract_spans
        ),
        featurize_spans,
    )


def _locate_matches(found: Column) -> Column:
    """Compute span offsets from the cumulative lengths of the matches and the gaps between them."""
    offset_deltas = F.transform(
        found["matches"], lambda match, i: F.length(found["gaps"][i]) + F.length(match)
    )

    def build_span(match: Column, end: Column) -> Column:
        bounds = ((end - F.length(match)).alias("start"), end.alias("end"))
        return F.struct(
            found["kind"].alias("kind"),
            found["is_rule"].alias("is_rule"),
            *bounds,
            match.alias("value"),
        )

    spans = F.zip_with(found["matches"], prefix_scan(offset_deltas, add), build_span)
    return F.filter(spans, lambda span: span["end"] - span["start"] >= MIN_SPAN_LENGTH)


def _featurize_span(span: Column, utf32: Column) -> Column:
    kind, value = span["kind"], span["value"]
    feature_inputs = F.struct(
        F.regexp_replace(value, "[^0-9]", "").alias("digits"),
        substring_utf32(
            utf32, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"]
        ).alias("before"),
        substring_utf32(utf32, span["end"], span["end"] + CONTEXT_CHARS).alias("after"),
    )

    def build_candidate(inputs: Column) -> Column:
        digit_count = F.length(inputs["digits"])
        checks = {
            "email": F.lit(True),
            "ip": value.rlike(rf"^(?:{OCTET}(?:\.|\[\.\])){{3}}{OCTET}\z"),
            "card": digit_count.between(16, 19) & passes_luhn(inputs["digits"]),
            "phone": digit_count.between(8, 15),
        }
        features = [
            index_of(kind, KINDS),
            checks["ip"],
            *_format_features(value, inputs["digits"]),
            *_context_features(kind, inputs["before"], inputs["after"]),
        ]
        return F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")],
            (span["is_rule"] & map_lookup(kind, checks)).alias("confirmed"),
            F.array([feature.cast("double") for feature in features]).alias("features"),
        )

    return let(feature_inputs, build_candidate)


def _format_features(value: Column, digits: Column) -> list[Column]:
    count_patterns = (r"\pL", " ", "-", r"\.", ":", r"[(\[]", "[0-9]+")
    format_patterns = (
        r"^\+",
        "::",
        r"(?:\.|dot. ?)\pL{2,}\z",
        r"[0-9]{3}[ .-][0-9]{4}\z",
        r"\p{XDigit}{4}:",
    )
    return [
        F.length(value),
        F.length(digits),
        F.ascii(digits),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(digits).between(13, 19) & passes_luhn(digits),
        *[F.regexp_count(value, F.lit(pattern)) for pattern in count_patterns],
        *[value.rlike(pattern) for pattern in format_patterns],
    ]


def _context_features(kind: Column, before: Column, after: Column) -> list[Column]:
    def has_preceding_cue(cues: str) -> Column:
        return before.rlike(rf"(?i)\b(?:{cues})\b[^0-9@\n]{{0,16}}\z")

    return [
        map_lookup(
            kind, {cue_kind: has_preceding_cue(cues) for cue_kind, cues in CUES.items()}
        ),
        has_preceding_cue(NEGATIVE_CUES),
        before.rlike(r"(?:[\pL\pN+]|\pN[.,:/-])\z"),
        after.rlike(r"^(?:[\pL\pN]|[.,:/-]\pN)"),
        before.rlike(r"[\pN)] \z"),
        after.rlike(r"^ \pN"),
    ]


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + i % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value) % 10 == 0


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. The stride doubles each pass, so only O(log n) passes are needed."""

    def apply_scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            apply_scan_step,
        )

    return let(values, scan)


def encode_utf32(text: Column) -> Column:
    """Encode `text` at four bytes per code point, so `substring_utf32` can slice without scanning from the start."""
    return F.encode(text, "UTF-32")


def substring_utf32(utf32: Column, start: Column, end: Column) -> Column:
    # Decoding strips one leading byte order mark (BOM), so prepend one to preserve any BOM in the text itself.
    with_bom = F.concat(
        F.lit(b"\x00\x00\xfe\xff"), F.substring(utf32, 4 * start + 1, 4 * (end - start))
    )
    return F.decode(with_bom, "UTF-32")
