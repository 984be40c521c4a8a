"""Synthetic labelled examples for bootstrapping the scanners before real labels are available.

They cover common value formats and their context. They are no substitute for reviewed findings
from the target corpus, which can be passed to the same `fit` methods.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Each wildcard in a format is replaced with a random character from its alphabet.
ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "@": string.ascii_letters,
    "%": "0123456789abcdef",
    "&": "0123456789ABCDEF",
    "*": string.ascii_letters + string.digits,
    "?": string.ascii_letters + string.digits + "+/",
    "!": string.ascii_letters + string.digits + "!@#$%&*_-",
}
FILLERS = [
    "",
    "~~~~~ and the ~~~",
    "^~~~ of ~~~~~~.",
    "~~ ~~~~~~~~,",
    "is in ~~~~\n",
    "^^^^ ^^ -",
]
GENERIC_PATHS = [
    "",
    "~~~#",
    "~~~~~~.example",
    "src/~~~~~.py",
    "docs/~~~~.md",
    "config/~~~~.yaml",
]


class Template(NamedTuple):
    """An example template with contexts (`frames`, e.g. `key = "{}"`) and value formats (`forms`).

    `kind` is the value's label, or None for negative examples.
    """

    kind: str | None
    frames: Sequence[str]
    forms: Sequence[str]
    paths: Sequence[str] = GENERIC_PATHS


def generate_examples(
    spark: SparkSession, templates: Sequence[Template], count: int
) -> DataFrame:
    """Generate deterministic rows of `path`, `text` and ground-truth `spans` (kind, start, end)."""

    def sample_index(salt: Column, n_choices: Column) -> Column:
        return F.pmod(F.xxhash64("id", salt), n_choices).cast("int") + 1

    def sample_element(options: Column, salt: str) -> Column:
        return F.element_at(options, sample_index(F.lit(salt), F.array_size(options)))

    def generate_string(formats: Column, salt: str) -> Column:
        def expand_wildcard(char: Column, index: Column) -> Column:
            alphabet = F.coalesce(F.try_element_at(alphabets, char), char)
            n_choices = F.greatest(F.length(alphabet), F.lit(1))
            return F.substring(
                alphabet, sample_index(F.struct(F.lit(salt), index), n_choices), 1
            )

        return F.array_join(
            F.transform(F.split(sample_element(formats, salt), ""), expand_wildcard), ""
        )

    alphabets = F.from_json(F.lit(json.dumps(ALPHABETS)), "map<string,string>")
    array_fields = ", ".join(f"{name}: array<string>" for name in Template._fields[1:])
    templates_json = json.dumps([template._asdict() for template in templates])
    template_array = F.from_json(
        F.lit(templates_json), f"array<struct<kind: string, {array_fields}>>"
    )
    context = F.split(sample_element(F.col("frames"), "frame"), r"\{\}")
    parts = (
        spark.range(count)
        .select("id", F.inline(F.array(sample_element(template_array, "template"))))
        .select(
            "kind",
            generate_string(F.col("paths"), "path").alias("path"),
            F.concat_ws(" ", generate_string(F.lit(FILLERS), "lead"), context[0]).alias(
                "lead"
            ),
            generate_string(F.col("forms"), "value").alias("value"),
            F.concat_ws(" ", context[1], generate_string(F.lit(FILLERS), "tail")).alias(
                "tail"
            ),
        )
    )
    start = F.length("lead")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    spans = F.filter(F.array(span), lambda s: s["kind"].isNotNull())
    text = F.concat("lead", "value", "tail")
    return parts.select("path", text.alias("text"), spans.alias("spans"))


_BARE_CONTEXTS = ["{}", "({})", "{},"]
_REFERENCE_CONTEXTS = [
    *("order {}", "invoice no. {}", "tracking number: {}"),
    *("ISBN {}", "serial {}", "SKU {}"),
]
_PHONE_CONTEXTS = ["call {}", "Tel. {}", "phone number: {}", "mobile {}"]
_GOVERNMENT_ID_CONTEXTS = ["SSN {}", "social security number {}", "passport: {}"]
_AMOUNT_CONTEXTS = ["{} EUR", "total {}", "{} bytes", "{} views", "version {}"]
_PHONES = ["(###) ###-####", "###-###-####", "###.###.####", "0### ### ####"]
_NUMBERS = ["##########", "### ####", "#########", "########", "### ## ####"]
_CARDS = ["#### #### #### ####", "####-####-####-####", "#" * 16]
_IBANS = ["DE## #### #### #### #### ##", "GB##^^^^" + "#" * 14, "FR" + "#" * 25]
_DATES = ["19##-0#-1#", "2#.0#.19##", "1#/2#/20##", "1# March 19##", "July #, 20##"]
_NAMES = ["^~~~ ^~~~~~", "^~~~~~ ^~~~ ^~~~~~~", "^~~ ^~~~~~~~~", "^~~~~~~ ^~~~"]
_HEADINGS = [
    " ".join(["^" + "~" * size] * n_words)
    for size in range(1, 20, 2)
    for n_words in (2, 3)
]

PERSONAL_DATA_TEMPLATES = [
    Template(
        "email",
        [*_BARE_CONTEXTS, "write to {}"],
        ["~~~~ [at] ~~~~ [dot] com", "~~.~~~(at)~~~~.org"],
    ),
    Template(
        "email", ["email {}", "mail: {}", "contact {}"], ["~~~~ at ~~~~~ dot com"]
    ),
    Template(None, _BARE_CONTEXTS, ["look at ~~~~~ dot com", "hosted at ~~~~ dot org"]),
    Template(
        "ip",
        [*_BARE_CONTEXTS, "client {}"],
        ["2001:db8:%%%%::%%%", "%%%%:" * 7 + "%%%%"],
    ),
    Template(
        None,
        [*_BARE_CONTEXTS, "at {}", "time {}"],
        ["1#:##:##", "#:##:##", "0#:##:##:##"],
    ),
    # A number with an invalid check digit counts as a mistyped card only in a card-related context.
    Template("card", ["card {}", "Visa: {}", "card number {}"], _CARDS),
    Template(None, _BARE_CONTEXTS, _CARDS),
    Template("phone", _BARE_CONTEXTS, _PHONES),
    Template("phone", _PHONE_CONTEXTS, _PHONES + _NUMBERS[:2]),
    Template("id", _BARE_CONTEXTS, ["###-##-####"]),
    Template("id", _GOVERNMENT_ID_CONTEXTS, ["#" * 9, "###-##-####"]),
    Template("iban", [*_BARE_CONTEXTS, "IBAN {}", "bank account: {}"], _IBANS),
    Template(None, _BARE_CONTEXTS, ["^^##^^^^####", "^^##########"]),
    Template(None, _BARE_CONTEXTS + _AMOUNT_CONTEXTS, [*_NUMBERS, "#" * 13, "#" * 19]),
    Template(None, _REFERENCE_CONTEXTS, [*_NUMBERS, "###-##-####"]),
    Template(None, _REFERENCE_CONTEXTS, _PHONES),
    Template(None, _REFERENCE_CONTEXTS, _CARDS + _IBANS),
    Template(
        "birthdate",
        ["born on {}", "date of birth: {}", "DOB {}", "geboren am {}"],
        _DATES,
    ),
    Template(
        None, [*_BARE_CONTEXTS, "published {}", "updated on {}", "due {}"], _DATES
    ),
    Template(
        "address",
        [*_BARE_CONTEXTS, "lives at {}"],
        ["### ^~~~~ Street", "## ^~~ ^~~~~ Road"],
    ),
    Template(
        "address",
        ["address: {}", "ship to {}"],
        ["#### ^~~~~~ Avenue", "## ^~~~ ^~~~~"],
    ),
    Template(
        None,
        [*_BARE_CONTEXTS, "chapter {}"],
        ["## ^~~~ ^~~~~", "20## ^~~~~ ^~~ ^~~~~~"],
    ),
    Template(
        "name",
        ["Mr. {}", "Dr. {}", "my name is {}", "patient: {}", "signed {}"],
        _NAMES,
    ),
    Template(None, [*_BARE_CONTEXTS, "under the {}", "in {}"], _NAMES),
    Template(None, _BARE_CONTEXTS, _HEADINGS),
]

_RANDOM_TOKENS = [
    "%" * 32,
    "%" * 40,
    "%" * 64,
    "&" * 32,
    "&" * 40,
    "*" * 24,
    "*" * 40,
    "?" * 42 + "==",
]
_VENDOR_TOKENS = [
    "AKIA" + "&^" * 8,
    "ghp_" + "*" * 36,
    "sk_live_" + "*" * 24,
    "xoxb-########-" + "*" * 24,
]
_VENDOR_TOKENS_WITHOUT_DIGITS = [
    *("AKIA" + "^" * 16, "ghp_" + "@" * 36, f"github_pat_{'@' * 22}_{'@' * 59}"),
    *(
        "glpat-" + "@" * 20,
        f"glpat-{'@' * 6}_{'@' * 7}-{'@' * 5}",
        "sk_live_" + "@" * 24,
    ),
    *("xoxb-" + "@" * 24, "AIza" + "@" * 35, f"eyJ{'@' * 17}.eyJ{'@' * 40}.{'@' * 30}"),
]
_VENDOR_LOOKALIKES = [
    *(
        "sk_~~~~_~~~~~~_~~~~~~~",
        "sk-~~~~~~~~-~~~~~~~~~~-~~~~~~~~",
        "sk_SK/^^_^^^^^^^^/~~~~~~",
    ),
    *("ghs_get_~~~~~_config_value", "sk_live_" + "x" * 24, "sk-your-api-key-goes-here"),
    *(
        "ASIA_^^^^^_^^^^^^^^^^",
        "ASIA-^^^^^^^^-^^^^^^^^^-^^^^^^^",
        "ASIA-^~~~~~~-^~~~~-20##",
    ),
]
_PASSWORDS = ["!" * 10, "!" * 16, "^~~~~~##!", "~~~~##^^~~"]
_PLACEHOLDERS = [
    *(
        "your_api_key_here",
        "<insert-token>",
        "${SECRET_KEY}",
        "changeme",
        "x" * 24,
        "0" * 32,
    ),
    *(
        "os.environ.get(name)",
        "example-password-123",
        "settings.default_token",
        "REPLACE_WITH_KEY",
    ),
]
_ASSIGNMENT_CONTEXTS = [
    *(
        'token = "{}"',
        'TOKEN = "{}"',
        "api_key: {}",
        "SECRET_KEY={}",
        "password = '{}'",
    ),
    *('"client_secret": "{}"', "accessToken={}", "pwd: {}", 'credentials = "{}"'),
]
_DIGEST_CONTEXTS = [
    *('sha256 = "{}"', "commit {}", "checksum: {}"),
    *('"id": "{}"', "etag={}", 'revision = "{}"'),
]
_NOTE_CONTEXTS = ["name = {}", "note: {}", 'title: "{}"', "{}"]
_SECRET_PATHS = [*GENERIC_PATHS, ".env", "deploy/credentials.json"]
_KEY_BLOCK = "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----"

SECRET_TEMPLATES = [
    Template("secret", _ASSIGNMENT_CONTEXTS, _RANDOM_TOKENS, _SECRET_PATHS),
    Template("secret", _ASSIGNMENT_CONTEXTS, _RANDOM_TOKENS + _VENDOR_TOKENS),
    Template("secret", _ASSIGNMENT_CONTEXTS, _PASSWORDS, _SECRET_PATHS),
    Template(
        "secret",
        ["Authorization: Bearer {}", "the API key is {}", "use token {}"],
        _RANDOM_TOKENS,
    ),
    Template(
        "secret",
        _BARE_CONTEXTS,
        [*_VENDOR_TOKENS, f"eyJ{'*' * 20}#.eyJ{'*' * 40}.{'*' * 30}"],
    ),
    Template(
        "secret", [*_BARE_CONTEXTS, "use token {}"], _VENDOR_TOKENS_WITHOUT_DIGITS
    ),
    Template("secret", ["postgres://app:{}@db.example/main"], ["*" * 12, "^~~~~##~~"]),
    Template(
        "secret", ["{}"], [_KEY_BLOCK.format("\n".join(["?" * 64] * n)) for n in (1, 4)]
    ),
    Template(None, _ASSIGNMENT_CONTEXTS, _PLACEHOLDERS),
    Template(None, _BARE_CONTEXTS + _NOTE_CONTEXTS, _VENDOR_LOOKALIKES),
    Template(
        None, ["postgres://user:{}@localhost/main"], ["password", "secret", "changeme"]
    ),
    Template(None, _DIGEST_CONTEXTS, _RANDOM_TOKENS),
    Template(
        None,
        [*_BARE_CONTEXTS, '"{}"'],
        _RANDOM_TOKENS,
        [*GENERIC_PATHS, "package-lock.json", "go.sum"],
    ),
    Template(
        None,
        _ASSIGNMENT_CONTEXTS,
        _RANDOM_TOKENS + _PASSWORDS,
        ["tests/fixtures/~~~~.json", "mock/~~~.py"],
    ),
    Template(
        None,
        _BARE_CONTEXTS + _DIGEST_CONTEXTS,
        ["%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%", "#" * 22],
    ),
    Template(
        None,
        _BARE_CONTEXTS + _DIGEST_CONTEXTS,
        ["get_user_config_value_v#", "src/main/test_data/file##"],
    ),
    Template(None, _NOTE_CONTEXTS, ["~~~~~~~~", "^~~~~~", "#.##.###"]),
]
