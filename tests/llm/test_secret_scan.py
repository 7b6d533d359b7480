import hashlib
import random
import re
from operator import itemgetter

from platewise.llm.queries import secret_spans
from platewise.llm.secret_scan import (
    OwnershipConfig,
    find_secrets,
    redact_secrets,
    find_secrets_by_document,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_edge_cases,
    generate_text,
    records,
    read_sample_documents,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def made_up_key(seed, size=20, alphabet="ghjkmnpqrstuvwxyzGHJKMNPQ23456789"):
    """Generate a deterministic fake key. All credentials in this file are synthetic."""
    return "".join(random.Random(seed).choices(alphabet, k=size - 1)) + "7"


def base_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_base_spans_match_brute_force(spark, either_size):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        "=",
        " : ",
        '"',
        "' ",
        "\n",
    ]
    fragments += [
        "😀",
        "é",
        "AKIA",
        "QWERTY1",
        "abcdef01",
        "0123456",
        "short",
        "secret=x;",
        "token=",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 15,
        "a" * 16,
        "AKIA" + "Q" * 13,
        "AKIA" + "Q" * 14,
        "f" * 100_000,
    ]
    texts += [
        f"{generate_text(rng, 50_000)} passwd:{made_up_key(1)}",
        f"ä {'0' * 16}" * 5000,
    ]
    spans_by_id = collect_by_id(
        find_secrets_by_document(add_edge_cases(documents(spark, texts))), "spans"
    )
    actual = {
        doc_id: [
            (span["kind"], span["start"], span["end"]) for span in spans if span["base"]
        ]
        for doc_id, (spans,) in spans_by_id.items()
    }
    assert actual == dict(enumerate(map(base_spans, texts)))


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    tutorial_key, private_key, forked_key, template_key = map(made_up_key, range(4))
    locations_by_key = {
        tutorial_key: [("ann", "a"), ("bo", "b"), (None, None)],
        private_key: [("ann", f"service{i}") for i in range(9)] * 2,
        forked_key: [("ann", "app"), ("bo", "app")],
        template_key: [("ann", "a"), ("ann", "b"), ("bo", "c"), ("bo", "d")],
        "your_token_here_1": [("ann", "a")],
    }
    rows = [
        (f"token={key}", *location)
        for key, locations in locations_by_key.items()
        for location in locations
    ]
    texts, owners, repositories = map(list, zip(*rows, strict=True))
    docs = documents(spark, texts, account=owners, repo=repositories)
    spans = records(
        find_secrets(docs, OwnershipConfig("account", "repo", max_repositories=3))
    )
    get_classification = itemgetter("n_owners", "n_repositories", "verdict")
    actual = {
        texts[span["doc_id"]][span["start"] : span["end"]]: get_classification(span)
        for span in spans
    }
    assert len(spans) == len(rows)
    assert actual == {
        tutorial_key: (3, 3, "example"),
        private_key: (1, 9, "live"),
        forked_key: (2, 2, "live"),
        template_key: (2, 4, "example"),
        "your_token_here_1": (1, 1, "placeholder"),
    }


def test_additional_detectors_report_only_new_live_secrets(spark):
    live_secrets = {
        "vendor": "ghp_" + made_up_key(1, 36),
        "web_token": ".".join(
            ["eyJ" + made_up_key(2, 40), made_up_key(3, 40), made_up_key(4)]
        ),
        "opaque": made_up_key(5, 40),
        "url_password": made_up_key(6, 12),
        "assign": "ghp_" + made_up_key(7, 36),
    }
    example_key = "ghp_" + made_up_key(8, 36)
    text = (
        "😀 {vendor} {web_token} {opaque} db://me:{url_password}@host secret={assign} "
    )
    text = text.format(**live_secrets) + f"{example_key} {'Long' * 10}"
    spans = records(
        find_secrets(
            documents(spark, [text, example_key, example_key], source=["a", "b", "c"])
        )
    )
    actual = [
        (span["doc_id"], span["kind"], text[span["start"] : span["end"]])
        for span in spans
    ]
    assert sorted(actual) == sorted(
        (0, kind, secret) for kind, secret in live_secrets.items()
    )


def test_only_live_secrets_are_redacted(spark, either_size):
    example_token = f"token={made_up_key(0)}"
    nested_key = "x" + made_up_key(1, 20, "0123456789abcdef") + "x"
    cases = [
        (
            f"😀 secret={made_up_key(2)} ä {example_token}",
            f"😀 secret=# ä {example_token}",
        ),
        (f"passwd: {nested_key};", "passwd: #;"),
        (f"{made_up_key(3, 40)} {made_up_key(4, 40)}", "# #"),
        (f"ö token={made_up_key(5)}\n" * 2000, "ö token=#\n" * 2000),
        *(
            (text, text)
            for text in [
                example_token,
                example_token,
                "token=your_token_here_1",
                *EDGE_CASE_TEXTS,
            ]
        ),
    ]
    owners = [str(i) for i in range(len(cases))]
    docs = add_edge_cases(documents(spark, [text for text, _ in cases], source=owners))
    redacted_df = redact_secrets(docs, marker="#")
    assert redacted_df.columns == docs.columns
    assert collect_by_id(redacted_df, "text") == {
        doc_id: case[1:] for doc_id, case in enumerate(cases)
    }


def test_empty_table(spark):
    assert redact_secrets(documents(spark, [])).isEmpty()
    assert find_secrets_by_document(documents(spark, [])).isEmpty()


def test_report_assignment_spans_start_at_keyword(spark, tmp_path):
    # These credentials are synthetic.
    cases = {
        "😀 Token = 'ghjkmnpqrstu'": "assign:2:23",
        "api_key=0123456789abcdef": "assign:0:24,hex:8:24",
        "0123456789abcdeapikey:AKIAQQQQQQQQQQQQQQ": "hex:0:16,assign:15:40,access:22:40",
        "password = ghjkmnpqrst": "",
    }
    documents(spark, list(cases)).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_id(
        secret_spans(spark, str(tmp_path)), "spans", "base_sha256"
    ) == {
        doc_id: (spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(cases.values())
    }


def test_report_matches_brute_force(spark, sample_data):
    report_df = secret_spans(spark, str(sample_data / "sf0.01"))
    actual = collect_by_id(
        report_df, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    docs = read_sample_documents(sample_data, "sf0.01")
    assert len(actual) == len(docs)
    for doc in docs:
        *counts, digest, spans = actual[doc["doc_id"]]
        expected_spans = [
            ":".join(map(str, span))
            for span in base_spans(doc["text"], whole_matches=True)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind, *_ in BASE_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))
