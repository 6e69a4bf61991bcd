"""Bootstrap training data for secret detection from an unlabelled corpus.

Regex matches are labelled as secrets. These alone would teach the network nothing beyond the rules,
so synthetic keys in well-known formats and similar-looking benign strings are also inserted into
sentences from the corpus. Manually reviewed findings use the same schema and can supplement or
replace this data.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.llm.char_network import extract_with_context
from txmetrics.llm.expressions import sanitize_text
from txmetrics.llm.runtime import map_texts
from txmetrics.llm.secret_scan import find_rule_matches

# In a template, `{x12}` expands to 12 random characters from alphabet x, and `{w1}` to one word.
_ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "u": string.ascii_uppercase + string.digits,
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "s": string.ascii_letters + string.digits + "-_",
}
# Templates for API keys, access tokens and generated passwords, and their typical prefixes.
_SECRET_TEMPLATES = (
    "{a14}",
    "{a20}",
    "{a32}",
    "{b40}",
    "{b43}=",
    "{b86}==",
    "{s43}",
    "AIza{s35}",
    "ASIA{u16}",
    "eyJ{s60}",
    "ghp_{a36}",
    "sk-{a48}",
    "sk_live_{a24}",
    "xoxb-{d12}-{a24}",
)
_SECRET_PREFIXES = (
    "",
    "",
    "",
    "Authorization: Bearer ",
    "key=",
    'credential: "',
    "pwd ",
    "--auth ",
)
# Templates for numbers, dates, ids, paths and code identifiers, and their typical prefixes.
_BENIGN_TEMPLATES = (
    "{d13}",
    "{d16}",
    "{d4}-{d4}-{d4}-{d4}",
    "+{d1}-{d3}-{d3}-{d4}",
    "20{d2}-0{d1}-1{d1}T1{d1}",
    "{h8}-{h4}-{h4}-{h4}-{h12}",
    "INV-20{d2}-{d6}",
    "{w1}{d4}",
    "{w1}_{w1}_v{d1}",
    "{w1}-{w1}-{d2}",
    "com/{w1}/{d4}/{w1}",
    "{w1}{W1}",
    "get{W2}",
    "{W3}",
)
_BENIGN_PREFIXES = ("", "", "", "id=", 'name: "', "see ", "https://example.", "self.")

_FINDING_TYPE = pa.struct(
    {
        "before": pa.string(),
        "candidate": pa.string(),
        "after": pa.string(),
        "is_secret": pa.bool_(),
    }
)


def bootstrap_findings(
    docs: DataFrame, max_documents: int = 2000, min_synthetic: int = 4000
) -> DataFrame:
    """Generate rows of `before`, `candidate`, `after` and `is_secret` to train a secret model.

    Samples at most `max_documents` distinct texts by hash and inserts at least `min_synthetic`
    synthetic strings across them. Empty input produces no rows.
    """
    texts = docs.select(sanitize_text().alias("text")).withColumn(
        "seed", F.xxhash64("text")
    )
    seeds = texts.select("seed").distinct().orderBy("seed").limit(max_documents)
    n_sampled, max_seed = seeds.agg(F.count("*"), F.max("seed")).first()
    n_pairs = min_synthetic // (2 * max(n_sampled, 1)) + 1

    def label_batch(texts: pa.LargeBinaryArray, seeds: pa.Array) -> dict[str, pa.Array]:
        rows = zip(texts.cast(pa.string()).to_pylist(), seeds.to_pylist(), strict=True)
        findings = [
            list(_generate_findings(text, random.Random(seed), n_pairs))
            for text, seed in rows
        ]
        return {"findings": pa.array(findings, pa.list_(_FINDING_TYPE))}

    sample = texts.filter(F.col("seed") <= max_seed).dropDuplicates(["seed"])
    schema = "before: string, candidate: string, after: string, is_secret: boolean"
    labelled = map_texts(
        sample, label_batch, f"findings array<struct<{schema}>>", "seed"
    )
    return labelled.select(F.inline("findings"))


def _generate_findings(
    text: str, rng: random.Random, n_pairs: int
) -> Iterator[tuple[str, str, str, bool]]:
    """Yield the rule matches in `text`, then `n_pairs` synthetic secret/benign example pairs."""
    for _, match in find_rule_matches(text):
        yield (*extract_with_context(text, *match.span(1)), True)
    words = re.findall("[a-z]{3,}", text) or ["value"]

    def fill_placeholder(placeholder: re.Match) -> str:
        kind, count = placeholder[1], int(placeholder[2])
        parts = rng.choices(_ALPHABETS.get(kind, words), k=count)
        return "".join(map(str.capitalize, parts) if kind == "W" else parts)

    class_specs = [
        (True, _SECRET_TEMPLATES, _SECRET_PREFIXES),
        (False, _BENIGN_TEMPLATES, _BENIGN_PREFIXES),
    ]
    for is_secret, templates, prefixes in class_specs * n_pairs:
        insert_pos = text.find(" ", rng.randint(0, len(text))) + 1
        before, _, after = extract_with_context(text, insert_pos, insert_pos)
        prefix = rng.choice(prefixes)
        suffix = '" ' if prefix.endswith('"') else rng.choice([" ", " ", ". ", "\n"])
        candidate = re.sub(r"\{(\w)(\d+)\}", fill_placeholder, rng.choice(templates))
        yield before + prefix, candidate, suffix + after, is_secret
