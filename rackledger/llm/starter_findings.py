"""Synthetic labelled findings for training a secret filter until a team has reviewed findings of its own.

Every value is generated from a hash of its row id. None is or ever was a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    initcap,
    inline,
    left,
    lit,
    pmod,
    regexp_replace,
    repeat,
    replace,
    sha2,
    split,
    struct,
    unhex,
    upper,
    when,
    xxhash64,
)

from rackledger.llm.secret_scans import DICTIONARY, ISSUER_PREFIXES
from rackledger.operators.rows import with_optimizer_barrier

# Text that typically precedes a key, a password, a harmless hash and an arbitrary value, respectively.
SECRET_PREFIXES = [
    'api_key = "',
    '"client_secret": "',
    "Authorization: Bearer ",
    "export ACCESS_TOKEN=",
    "signingKey: '",
]
PASSWORD_PREFIXES = [
    "DB_PASSWD=",
    "password: ",
    "postgres://app:",
    "pwd = '",
    "the password is ",
]
HASH_PREFIXES = [
    "checksum = '",
    "commit ",
    "digest: sha256:",
    'ETag: "',
    '"integrity": "',
    "md5 ",
    "revision=",
    "trace ",
]
NEUTRAL_PREFIXES = ["", "and then ", "import ", 'name = "', "see ", "value: ", "| "]
# Text before the prefix. Its harmless keywords are unrelated to the candidate and must not suppress a detection.
DISTRACTOR_PHRASES = [
    "",
    "",
    "a dummy, ",
    "commit it.\n",
    "in public ",
    "it was so ",
    "one example; ",
]
SUFFIXES = [
    "",
    '"',
    '",\n',
    " and more words",
    "; // example",
    " (public)",
    "\ncommit",
    "@db.example.com/app",
]
# Paths that may hold anything, paths that hold credentials, and paths that hold hashes and examples.
NEUTRAL_PATHS = ["", "app/main.py", "forum"]
SENSITIVE_PATHS = ["config/prod.env", "deploy/values.yaml"]
PUBLIC_PATHS = ["docs/README.md", "tests/a.py", "yarn.lock"]
# Words commonly used in human-chosen passwords.
COMMON_WORDS = """
    apple autumn castle coffee dragon falcon garden guitar hunter island jungle lemon monkey orange pepper planet rabbit
    river shadow silver summer sunshine thunder tiger violet winter yellow
""".split()
PLACEHOLDERS = [
    "${ACCESS_TOKEN}",
    "********",
    "00000000000000000000000000000000",
    "<your-api-key>",
    "[REDACTED]",
    "changeme",
    "INSERT_YOUR_TOKEN_HERE",
    "os.environ[",
    "required",
    "self.config.token",
    "xxxxxxxxxxxxxxxxxxxxxxxx",
]
SYLLABLES = "an ber cion der eau ein gen heit ing lich ment on que re sch ter tion ung ver zu".split()


def generate_synthetic_findings(
    spark: SparkSession, n_rows: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate secrets (random keys, passwords) and false positives (hashes, UUIDs, identifiers, words, placeholders).

    Secrets are more likely in some paths and false positives in others. A plain-word passphrase is labelled a false
    positive only when it appears in a public path, such as documentation or tests.
    """

    def random_int(salt: str, upper_bound: int) -> Column:
        return pmod(xxhash64("id", lit(f"{seed} {salt}")), lit(upper_bound)).cast("int")

    def random_choice(salt: str, options: Sequence[Column | str]) -> Column:
        return array(*map(lit, options))[random_int(salt, len(options))]

    def random_choices(salt: str, options: Sequence[str], count: int) -> Column:
        options_array = split(lit(" ".join(options)), " ")
        return array(
            *(
                options_array[random_int(f"{salt} {index}", len(options))]
                for index in range(count)
            )
        )

    digest = sha2(concat_ws(" ", lit(seed), "id"), 512)
    base64 = regexp_replace(F.base64(unhex(digest)), r"\s", "")
    length = random_choice("length", [20, 24, 32, 32, 36, 40, 40, 48, 64])
    alphanumeric = regexp_replace(base64, "[+/]", "")
    words = random_choices("word", DICTIONARY, 4)
    syllables = array_join(random_choices("syllable", SYLLABLES, 8), "")
    password_words = random_choices("everyday", COMMON_WORDS, 4)
    key_body = concat(
        lit(" PRIVATE KEY-----\n"),
        repeat(base64, 12),
        lit("\n-----END PRIVATE KEY-----"),
    )
    issuer_prefix = random_choice("prefix", ISSUER_PREFIXES)
    credential_body = (
        when(issuer_prefix.startswith("-"), key_body)
        .when(issuer_prefix.rlike("^[A-Z]+$"), upper(left(alphanumeric, lit(16))))
        .otherwise(left(alphanumeric, length))
    )
    value_cols = {
        "random": left(
            random_choice("code", [digest, upper(digest), base64, alphanumeric]), length
        ),
        "password": concat(
            left(alphanumeric, 8 + random_int("short", 10)),
            random_choice("mark", ["", "!", "#7"]),
        ),
        "chosen": concat_ws(
            "",
            initcap(password_words[0]),
            random_choice("sign", ["", "", *"!#@_"]),
            random_int("number", 100_000),
        ),
        "phrase": concat_ws(
            "", F.slice(password_words, 1, 2 + random_int("phrase", 3))
        ),
        "issued": concat(issuer_prefix, credential_body),
        "unique_id": regexp_replace(
            digest, r"(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        "placeholder": random_choice(
            "placeholder",
            [
                *PLACEHOLDERS,
                concat(issuer_prefix, repeat(random_choice("filler", "xX0"), 24)),
            ],
        ),
        "wordy": random_choice(
            "wordy",
            [
                concat(
                    replace(initcap(array_join(words, " ")), lit(" ")),
                    random_choice("suffix", ["", "V2", "64"]),
                ),
                upper(array_join(words, "_")),
                array_join(words, "/"),
                concat(array_join(words, "-"), random_choice("year", ["", "-2024"])),
                upper(syllables),
                left(syllables, 8 + random_int("short", 10)),
            ],
        ),
    }
    non_public_paths = NEUTRAL_PATHS + SENSITIVE_PATHS
    all_paths = NEUTRAL_PATHS + SENSITIVE_PATHS + PUBLIC_PATHS
    finding_specs = [
        ("random", SECRET_PREFIXES, non_public_paths + all_paths, True),
        (
            "random",
            SECRET_PREFIXES + PASSWORD_PREFIXES,
            non_public_paths + all_paths,
            True,
        ),
        (
            "password",
            SECRET_PREFIXES + PASSWORD_PREFIXES,
            non_public_paths + all_paths,
            True,
        ),
        ("chosen", PASSWORD_PREFIXES, non_public_paths, True),
        ("phrase", PASSWORD_PREFIXES, non_public_paths, True),
        (
            "issued",
            SECRET_PREFIXES + NEUTRAL_PREFIXES,
            non_public_paths + all_paths,
            True,
        ),
        ("random", HASH_PREFIXES + NEUTRAL_PREFIXES, all_paths + PUBLIC_PATHS, False),
        (
            "unique_id",
            HASH_PREFIXES + NEUTRAL_PREFIXES,
            all_paths + PUBLIC_PATHS,
            False,
        ),
        (
            "placeholder",
            SECRET_PREFIXES + PASSWORD_PREFIXES,
            all_paths + PUBLIC_PATHS,
            False,
        ),
        ("phrase", PASSWORD_PREFIXES, PUBLIC_PATHS, False),
        ("wordy", SECRET_PREFIXES + NEUTRAL_PREFIXES, all_paths + PUBLIC_PATHS, False),
    ]
    finding_structs = [
        struct(
            col(value_col),
            random_choice("lead", prefixes),
            random_choice("path", paths),
            lit(label),
        ).cast("struct<value string, before string, path string, is_secret boolean>")
        for value_col, prefixes, paths, label in finding_specs
    ]
    context_cols = {
        "after": random_choice("trail", SUFFIXES),
        "earlier": random_choice("earlier", DISTRACTOR_PHRASES),
    }
    synthetic_values = with_optimizer_barrier(
        spark.range(n_rows, numPartitions=1).withColumns(value_cols)
    )
    selected_finding = inline(array(random_choice("kind", finding_structs)))
    findings = synthetic_values.select(
        selected_finding, *(text.alias(name) for name, text in context_cols.items())
    )
    return findings.withColumn("before", concat("earlier", "before")).drop("earlier")
