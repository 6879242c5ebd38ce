"""Generate synthetic training data for the span model, for users without their own annotations.

Each sentence contains two fake values, either PII or lookalikes, each after a prefix that may indicate its type.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybin.llm.common.rows import let
from tallybin.llm.pii.candidates import passes_luhn
from tallybin.sources.storage import materialize

# Template placeholders: # is any digit, N a digit from 2 to 9, X a letter, H a hex digit, O an octet (0-255), and
# L the Luhn check digit. All other characters are literals.
ALPHABETS = {
    "#": "0123456789",
    "N": "23456789",
    "X": "abcdefghijklmnopqrstuvwxyz",
    "H": "0123456789abcdef",
}

# Formats that are PII in any context.
UNAMBIGUOUS_FORMATS = {
    "email": (
        "XXXX.XXXXX@XXXXX.com",
        "XXX##@XXXX.co.uk",
        "XéXX@XXXXX.fr",
        "XXXX@XüXXX.de",
        "XXXXX [at] XXXX [dot] org",
        "XXX.XXX(at)XXXXX.net",
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "2HHH:HHH:HHHH:HH:HHHH:HHH:HHHH:HHHH",
        "2HHH:HHH::HHHH:HH",
    ),
    "card": (
        "4##############L",
        "4##############L",
        "5##############L",
        "6011###########L",
        "37############L",
        "4### #### #### ###L",
        "5###-####-####-###L",
        "4###.####.####.###L",
        "34## ###### ####L",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "+1 (N##) N##-####",
        "+1-N##-N##-####",
        "+44 N# #### ####",
        "+49 N## #######",
        "+33 N ## ## ## ##",
        "+N##########",
        "(N##) N##-####",
    ),
}

# Likely formats are PII unless the prefix indicates otherwise. Ambiguous formats are PII only after a matching prefix.
LIKELY_FORMATS = {
    "phone": ("N##-N##-####", "N##.N##.####", "0N# #### ####", "0N ## ## ## ##")
}
AMBIGUOUS_FORMATS = {
    "phone": ("N##N######", "N## N## ####", "0N########"),
    "card": ("4###########L", "36###########L"),
}

# Dates, times, amounts, versions, codes and hashes.
NON_PII_FORMATS = (
    "20##-0N-1#",
    "0N/1#/20##",
    "0N-1#-20##",
    "20##-0N-1# 1#:N#:0#",
    "1#:0#:N#",
    "19##-20##",
    "19## 19## 20## 20##",
    "N ### ###",
    "N# ### ### ###",
    "N#### N####",
    "N# N# N# N# N#",
    "N.##########",
    "0.0#######",
    "N####",
    "N#######",
    "N.#.N###.N##",
    "1#.0.1####.N###",
    "N.#.#",
    "978-#-####-####-#",
    "978##########",
    "1############",
    "1#########",
    "N###############",
    "9#################",
    "N###-####-####-####",
    "HH:HH:HH:HH:HH:HH",
    "XXXX@latest",
    "XXX@N",
    "HHHHHHHHHHHHHHHHHH",
    "HHHHHHHHa##########cHHHHHHHH",
    "##########dHHHHHHH",
    "HHHHHHe0#########",
    "XX#########XX",
    "HHHHHHHH-HHHH-4HHH-HHHH-HHHHHHHHHHHH",
)

# Prefixes grouped by what they indicate: nothing, a non-PII number, or a specific kind of PII.
LEAD_INS = {
    "nothing": (
        " ",
        " ",
        " ",
        " ",
        " ",
        " ",
        "\n",
        ", ",
        " (",
        ": ",
        "=",
        ' "',
        " and ",
        " it was ",
        " of the ",
        ". Then ",
        " und die ",
        " de la ",
        " | ",
    ),
    "other": (
        " order ",
        " invoice no. ",
        " ISBN ",
        " serial number ",
        " tracking: ",
        " version ",
        " ref ",
        " id=",
    ),
    "email": (" email: ", " write to "),
    "ip": (" IP ", " login from "),
    "card": (" card ", " Visa: ", " credit card number "),
    "phone": (" call ", " Tel. ", " phone: ", " my mobile is ", " fax "),
}
ENDINGS = ("", ".", ", and", " today", " the rest", ")", '"', ".\nNext", " | ")


def practice_texts(
    spark: SparkSession, num_rows: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate `num_rows` rows of `text` and its PII `spans`, in the schema expected by `train_pii_model`."""
    mentions = F.transform(
        F.lit([0, 1]), lambda i: _generate_mention(F.xxhash64("id", i, F.lit(seed)))
    )
    parts = spark.range(num_rows).select(
        mentions.alias("mentions"), _pick(ENDINGS, F.xxhash64("id")).alias("end")
    )
    first = F.col("mentions")[0]
    second = F.col("mentions")[1]
    spans = F.array(
        _span(first, F.lit(0)),
        _span(second, F.length(first["lead_in"]) + F.length(first["value"])),
    )
    return materialize(parts).select(
        F.concat(
            first["lead_in"], first["value"], second["lead_in"], second["value"], "end"
        ).alias("text"),
        F.filter(spans, lambda span: span["kind"].isNotNull()).alias("spans"),
    )


def _generate_mention(seed: Column) -> Column:
    """Generate a struct of `lead_in`, `value` and `kind`, where `kind` is null unless the value is PII in context."""
    groups = {
        "unmistakable": UNAMBIGUOUS_FORMATS,
        "likely": LIKELY_FORMATS,
        "ambiguous": AMBIGUOUS_FORMATS,
        "never": {"": NON_PII_FORMATS},
    }
    templates = [
        (template, kind, name)
        for name, group in groups.items()
        for kind in group
        for template in group[kind]
    ]
    prefixes = [
        (phrase, cue_kind)
        for cue_kind, phrases in LEAD_INS.items()
        for phrase in phrases
    ]
    template, kind, certainty = (_pick(values, seed) for values in zip(*templates))
    prefix, cue_kind = (_pick(values, F.xxhash64(seed)) for values in zip(*prefixes))
    is_pii = (certainty == "unmistakable") | (certainty == "likely") & (
        cue_kind != "other"
    )
    return F.struct(
        prefix.alias("lead_in"),
        _fill_template(template, seed).alias("value"),
        F.when(is_pii | (cue_kind == kind), kind).alias("kind"),
    )


def _fill_template(template: Column, seed: Column) -> Column:
    def fill_placeholder(char: Column, i: Column) -> Column:
        char_seed = F.xxhash64(seed, i)
        cases = [
            F.when(char == placeholder, _pick(alphabet, char_seed))
            for placeholder, alphabet in ALPHABETS.items()
        ]
        return F.coalesce(
            *cases, F.when(char == "O", F.pmod(char_seed, 256).cast("string")), char
        )

    def fill_check_digit(value: Column) -> Column:
        variants = F.transform(
            F.lit(list(ALPHABETS["#"])),
            lambda digit: F.replace(value, F.lit("L"), digit),
        )
        valid = F.filter(
            variants,
            lambda variant: passes_luhn(F.regexp_replace(variant, "[^0-9]", "")),
        )
        return F.when(value.contains("L"), valid[0]).otherwise(value)

    return let(
        F.array_join(F.transform(F.split(template, ""), fill_placeholder), ""),
        fill_check_digit,
    )


def _pick(values: Sequence[str], seed: Column) -> Column:
    return F.split(F.lit("\t".join(values)), "\t")[F.pmod(seed, len(values))]


def _span(mention: Column, offset: Column) -> Column:
    start = offset + F.length(mention["lead_in"])
    end = start + F.length(mention["value"])
    return F.struct(
        mention["kind"].alias("kind"), start.alias("start"), end.alias("end")
    )
