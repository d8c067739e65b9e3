"""Synthetic findings to bootstrap the secret classifier until hand-labelled data is available.

Real credentials must not be stored as training data. Instead, random strings in credential
formats and similar-looking hard negatives are injected into passages from the corpus.
Every value here is synthetic, and none is a valid credential.
"""

import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

from scorelake.llm.batches import map_batches, utf8
from scorelake.llm.sampling import bounded_sample
from scorelake.llm.secret_candidates import find_candidates

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits
_SECRET_NAMES = (
    """token password passwd pwd secret api_key apiKey access_token client_secret
    secret_key private_key auth credentials DB_PASSWORD""".split()
)
_HARMLESS_NAMES = (
    """commit revision sha1 sha256 md5 checksum hash digest etag integrity id uuid
    request_id trace_id version build""".split()
)
_PLACEHOLDERS = (
    """changeme password your_api_key_here YOUR_TOKEN_HERE REPLACE_ME not-a-real-secret
    xxxxxxxxxxxxxxxxxxxx 0000000000000000 ******** $SECRET_TOKEN process.env.API_KEY required
    abcdefghijklmnop example_password undefined""".split()
)
_CODE_WORDS = (
    """get set user account manager service request handler default config value file
    index main static images internal response builder factory connection""".split()
)
_PRODUCTION_PATHS = ".env config/production.yml deploy/values.yaml src/settings.py scripts/run.sh".split()
_LOW_RISK_PATHS = (
    "README.md docs/guide.md tests/fixtures/data.json package-lock.json".split()
)
_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "{}='{}'",
    "{} = {}",
)


def generate_synthetic_findings(
    docs: DataFrame, *, path: str, max_documents: int = 1000, per_document: int = 8
) -> DataFrame:
    """Generate :data:`FINDINGS_SCHEMA` rows from up to ``max_documents`` texts sampled by id hash.

    ``path`` is the column holding each document's file or source. Empty texts are supported.
    """
    texts = docs.select("doc_id", utf8("text").alias("text"), utf8(path).alias("path"))

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
        for batch in batches:
            findings = []
            for row in batch.to_pylist():
                words = row["text"].decode(errors="replace").split()
                rng = Random(str(row["doc_id"]))
                doc_path = row["path"].decode(errors="replace")
                for _ in range(per_document):
                    findings.extend(_inject_candidate(rng, words, doc_path))
            if findings:
                yield zip(*findings)

    return map_batches(
        bounded_sample(texts, "doc_id", max_documents), generate, FINDINGS_SCHEMA
    )


def _inject_candidate(rng: Random, words: list[str], doc_path: str) -> Iterator[tuple]:
    is_secret = rng.random() < 0.4
    template, value = (
        _generate_credential(rng) if is_secret else _generate_hard_negative(rng, words)
    )
    prefix, suffix = template.split("{}")
    pos = rng.randint(0, len(words))
    before = " ".join([*words[max(0, pos - 15) : pos], prefix])
    passage = before + value + " ".join([suffix, *words[pos : pos + 15]])
    likely, unlikely = (
        (_PRODUCTION_PATHS, _LOW_RISK_PATHS)
        if is_secret
        else (_LOW_RISK_PATHS, _PRODUCTION_PATHS)
    )
    (paths,) = rng.choices([[doc_path], likely, unlikely], weights=[6, 3, 1])
    for candidate in find_candidates(passage):
        if candidate.start <= len(before) < candidate.end:
            yield candidate.value, candidate.before, candidate.after, rng.choice(
                paths
            ), is_secret


def _generate_credential(rng: Random) -> tuple[str, str]:
    """Return a template such as ``token = "{}"`` and a synthetic secret to fill it."""
    assignment = _random_assignment_template(rng, _SECRET_NAMES)
    password = _random_string(
        rng, _BASE62 + rng.choice(["", "!#$%^&*"]), rng.randint(8, 20)
    )
    opaque_token = _random_string(
        rng, rng.choice([_HEX, _HEX, _HEX.upper(), _BASE62, _BASE62 + "+/"])
    )
    key_lines = "\n".join(
        _random_string(rng, _BASE62 + "+/", 64) for _ in range(rng.randint(1, 12))
    )
    known_format_secrets = [
        *(
            "AKIA" + _random_string(rng, alphabet, 16)
            for alphabet in (_BASE32, _BASE62[26:], _BASE32[:26])
        ),
        "AIza" + _random_string(rng, _BASE62 + "_-", 35),
        "ghp_" + _random_string(rng, _BASE62, 36),
        f"xoxb-{_random_string(rng, string.digits, 12)}-{_random_string(rng, _BASE62, 24)}",
        rng.choice(["sk_live_", "sk-", "glpat-"]) + _random_string(rng, _BASE62),
        ".".join("eyJ" + _random_string(rng, _BASE62 + "_-") for _ in range(3)),
        f"-----BEGIN PRIVATE KEY-----\n{key_lines}\n-----END PRIVATE KEY-----",
    ]
    options = [
        (rng.choice(["{}", "{}", "{}", assignment]), rng.choice(known_format_secrets)),
        (assignment, opaque_token),
        (assignment, password),
        ("Authorization: Bearer {}", opaque_token),
        (_random_url_template(rng), password),
    ]
    return rng.choices(options, weights=[8, 7, 4, 1, 3])[0]


def _generate_hard_negative(rng: Random, words: list[str]) -> tuple[str, str]:
    """Return a template and a non-secret value designed to match the candidate patterns."""
    doc_words = [
        word for word in rng.sample(words, min(len(words), 30)) if word.isalpha()
    ]
    parts = rng.choices(
        rng.choice([doc_words, doc_words, []]) or _CODE_WORDS, k=rng.randint(3, 6)
    )
    cased_parts = map(rng.choice([str.lower, str.lower, str.upper, str.title]), parts)
    phrase = rng.choice(["", "", "", "", "_", "-", ".", "/"]).join(cased_parts)
    id_templates = [
        _random_assignment_template(rng, _HARMLESS_NAMES),
        rng.choice(_HARMLESS_NAMES) + " {}",
    ]
    digits = _random_string(rng, string.digits, rng.randint(12, 22))
    host = f"{rng.choice(['mail', *parts])}{digits[2]}.example.com"
    identifiers = [
        _random_string(rng, _HEX, rng.choice([32, 40, 64])),
        "-".join(_random_string(rng, _HEX, size) for size in (8, 4, 4, 4, 12)),
        rng.choice(["", "", "-", "."]).join([digits[:4], digits[4:8], digits[8:]]),
    ]
    options = [
        ("{}", rng.choice([phrase, phrase.capitalize()])),
        (
            _random_assignment_template(rng, _CODE_WORDS),
            rng.choice([phrase, parts[0] + parts[1]]),
        ),
        (rng.choice(["{}", "{}", *id_templates]), rng.choice(identifiers)),
        (rng.choice(id_templates), _random_string(rng, _BASE62 + "+/")),
        (_random_assignment_template(rng, _SECRET_NAMES), rng.choice(_PLACEHOLDERS)),
        (f"{parts[0]}.{digits[:2]}@{{}}", host),
        ("{}@example.org", f"{phrase}.{digits[:2]}"),
        ("https:{}", f"//example.org/{'/'.join(parts)}/{digits[:5]}"),
    ]
    return rng.choices(options, weights=[10, 2, 5, 1, 2, 1, 1, 1])[0]


def _random_assignment_template(rng: Random, names: list[str]) -> str:
    name = rng.choice(names)
    return rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice([name, name, name.upper()]), "{}"
    )


def _random_url_template(rng: Random) -> str:
    scheme = rng.choice(["postgres", "https", "amqp", "redis", "ftp"])
    user, host, path = rng.sample(_CODE_WORDS, 3)
    return f"{scheme}://{user}:{{}}@{host}.{rng.choice(['example.com', 'test'])}/{path}"


def _random_string(rng: Random, alphabet: str, size: int | None = None) -> str:
    return "".join(rng.choices(alphabet, k=size or rng.randint(16, 64)))
