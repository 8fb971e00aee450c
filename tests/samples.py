"""Small test tables covering edge cases. All messages and corrupted bytes are synthetic."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termtide.sources.tables import SCHEMAS

FOLDER = "Inbox/test"


def at(hours):
    start = datetime(2024, 2, 14, tzinfo=timezone.utc)
    return None if hours is None else start + timedelta(hours=hours)


def part(payload, content_type="text/plain", *headers):
    lines = [f"Content-Type: {content_type}", *headers, "", ""]
    return "\r\n".join(lines).encode() + (
        payload.encode() if isinstance(payload, str) else payload
    )


def multipart(*parts, boundary="cut", closed=True):
    delimiter = f"\r\n--{boundary}".encode()
    payload = b"preamble" + b"".join(delimiter + b"\r\n" + subpart for subpart in parts)
    trailer = delimiter + b"--\r\nepilogue" if closed else b""
    return part(payload + trailer, f'multipart/mixed;\r\n boundary="{boundary}"')


ATTACHMENT_HEADER = "Content-Disposition: ATTACHMENT; filename=notes.txt"
BASE64_HEADER = "Content-Transfer-Encoding: BASE64"
QUOTED_PRINTABLE_HEADER = "content-transfer-encoding: Quoted-Printable"
UNKNOWN_CHARSET_CONTENT_TYPE = "text/plain; charset=x-nope"
NESTED_MULTIPART = multipart(
    multipart(part("deep"), boundary="in2"), part("inner"), boundary="in1"
)

# Case name -> (raw message, expected status, expected body).
MESSAGES = {
    "plain": (part("hello spark"), "ok", "hello spark"),
    "untyped": (b"Subject: hi\n\nbare the", "ok", "bare the"),
    "no headers": (b"just some words\nmore", "ok", "just some words\nmore"),
    "html": (part("<p>\nhello\n</p>", "TEXT/HTML"), "ok", "<p>\nhello\n</p>"),
    "blank": (part(" "), "ok", " "),
    "all quoted": (part("> old\n"), "ok", "> old\n"),
    "alternative": (multipart(part("plain"), part("<b>", "text/html")), "ok", "plain"),
    "attachment last": (
        multipart(part("one"), part("two", "text/plain", ATTACHMENT_HEADER)),
        "ok",
        "two",
    ),
    "untyped part": (multipart(b"\r\nuntyped part"), "ok", "untyped part"),
    "unclosed": (multipart(part("runs on\r\n"), closed=False), "ok", "runs on\r\n"),
    "boundary lookalike": (
        multipart(part("a\n--cutlery\nb --cut")),
        "ok",
        "a\n--cutlery\nb --cut",
    ),
    "beside nested": (multipart(NESTED_MULTIPART, part("outer")), "ok", "outer"),
    "base64": (
        part("ZsO8\r\ncg==\r\n", "text/plain; charset=UTF-8", BASE64_HEADER),
        "ok",
        "für",
    ),
    "quoted-printable": (
        part("f=FC=\r\nr", 'text/plain; CHARSET="latin1"', QUOTED_PRINTABLE_HEADER),
        "ok",
        "für",
    ),
    "utf-16": (
        part("/v8AaABpACE=", "text/plain;\n\tcharset=utf-16", BASE64_HEADER),
        "ok",
        "hi!",
    ),
    "koi8-r": (part(b"\xc4\xc1", "text/plain; charset=koi8-r"), "ok", "да"),
    "invalid bytes": (part(b"caf\xe9 bar"), "ok", "caf\N{REPLACEMENT CHARACTER} bar"),
    "unknown html": (
        multipart(part("fine"), part("x", "text/html; charset=x-nope")),
        "ok",
        "fine",
    ),
    "unknown charset": (
        part("lost", UNKNOWN_CHARSET_CONTENT_TYPE),
        "undecodable",
        None,
    ),
    "unknown and empty": (part("", UNKNOWN_CHARSET_CONTENT_TYPE), "undecodable", None),
    "not a text codec": (part("", "text/plain; charset=hex"), "undecodable", None),
    "unknown earlier": (
        multipart(part("a", UNKNOWN_CHARSET_CONTENT_TYPE), part("b")),
        "undecodable",
        None,
    ),
    "nested only": (
        multipart(NESTED_MULTIPART, part("%PDF", "application/pdf")),
        "no_text_part",
        None,
    ),
    "binary": (part(b"\x00\xff", "application/pdf"), "no_text_part", None),
    "calendar": (part("BEGIN", "text/calendar"), "no_text_part", None),
    "forwarded": (part(part("inside"), "message/rfc822"), "no_text_part", None),
    "no boundary": (part("text", "multipart/mixed"), "no_text_part", None),
    "empty": (part(""), "empty", None),
    "empty last": (multipart(part("real"), part("")), "empty", None),
    "no bytes": (b"", "no_content", None),
    "failed download": (None, "no_content", None),
}

# Message body -> expected corpus line.
BODIES = {
    "Hi all,\nOn Monday X wrote: \r\n> old\nSpark rocks!": "Hi all  Spark rocks ",
    "\t> old\n  <div>\nkept": "kept",
    "\N{NO-BREAK SPACE}> stays": "   stays",
    "Only this\nonly that\nOnly this": "only that",
    "see <span>this": "see  span this",
    "one\r\ntwo\r\n": "one  two ",
    "one\r> two": "one   two",
    "page\f\f\n\nthe end\f\n\n": "page   the end",
    "für café_2015 a😀b \N{KELVIN SIGN}elvin": "f r caf  2015 a b  elvin",
    " ": " ",
    "> old\n": "",
    "\n": "",
}

TEXTS = [
    "\N{ZERO WIDTH NO-BREAK SPACE}marked start",
    None,
    "",
    "   ",
    "null",
    "The Spark  cluster spark",
    "the aan ac0 aan",
    "tab\there no\N{NO-BREAK SPACE}break, ΟΔΟΣ İİ a😀 a😀b für",
    "line\nbreak and\r\nreturn",
    "\x00\x04control polygenelubricants",
    "long" * 900,
    "\N{FULLWIDTH LATIN SMALL LETTER A}aa 😀aa",
]

VALID_VECTORS = [
    (1 << 20, [5, 114801, 586461], [1.5, 0.0, -2.0]),
    (1 << 20, [586461], [2.0]),
    (1000, [0, 365, 999], [1.0, 2.0, 3.0]),
    (1000, [], []),
]
# (vector, expected validation error) pairs.
INVALID_VECTORS = [
    (None, "null_vector"),
    ((None, [1], [1.0]), "null_field"),
    ((8, None, [1.0]), "null_field"),
    ((8, [1, None], [1.0, 1.0]), "null_element"),
    ((8, [1], [None]), "null_element"),
    ((0, [], []), "size_not_positive"),
    ((8, [1, 2], [1.0]), "unequal_lengths"),
    ((8, [-1], [1.0]), "index_out_of_range"),
    ((8, [8], [1.0]), "index_out_of_range"),
    ((8, [2, 1], [1.0, 1.0]), "indices_not_rising"),
    ((8, [2, 2], [1.0, 1.0]), "indices_not_rising"),
    ((8, [1], [float("nan")]), "value_not_finite"),
    ((8, [1], [float("-inf")]), "value_not_finite"),
]

TEXT_FILE_CONTENTS = [
    b"a1\ra2\r\n\na4\n",
    b"",
    b"\xef\xbb\xbfmarked file\n\xef\xbb\xbfinner mark",
    b"bad \xff\xc3 bytes\x0bstay\xc2\x85\n\n",
    b"\n",
]
FRAMED_FILE_CONTENTS = [
    b"\x09null\nabc\n\x00\x8f\x80" + b"x" * 127 + b"\n\x04a\r\n\n",
    b"\x02ok\x8e\x01\x00cut short",
    b"\x02ok\x90rest",
    b"\x8d\x00",
    b"",
]


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.table(
        pa.array(rows, pa.struct(arrow_schema)).flatten(), schema=arrow_schema
    )


def write_table(data_dir, name, rows):
    pq.write_table(
        make_arrow_table(name, rows), data_dir / f"{name}.parquet", row_group_size=200
    )


def _generate_documents(rng):
    """Generate more documents than fit in a model window.

    The data is skewed, with about half the rows in one account, and IDs are not in batch order.
    """
    words = ["the", "spark", "Spark", "aan", "ac0", "ok"] + [
        f"word{n}" for n in range(60)
    ]
    texts = TEXTS + [
        " ".join(rng.choices(words[: 8 + n // 12], k=n % 7)) for n in range(700)
    ]
    account_ids = [1, 1, 1, 1, 2, 3, 4, -5]
    rows = [
        (
            n * 3 - 40,
            rng.choice(account_ids),
            n // 150 + rng.choice([0, 0, 2]),
            None,
            text,
        )
        for n, text in enumerate(texts + TEXTS)
    ]
    return [
        *rows,
        (2**62, 6, 9, at(0), "only document"),
        (2**62 + 1, 7, -1, at(0), None),
    ]


def make_edge_case_tables():
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(7)
    documents = _generate_documents(rng)
    contents = [content for content, _, _ in MESSAGES.values()]
    folders = [FOLDER] * 5 + ["Inbox/Test", "Inbox/test/old", "Büro"]
    hour_offsets = [None, 1, 1, 23.5, 24, 50, -500_000]

    def random_timestamp():
        return at(rng.choice(hour_offsets))

    messages = [
        (n, n % 4, FOLDER, 10, random_timestamp(), raw)
        for n, raw in enumerate(contents)
    ]
    for batch_id in (11, 13):
        messages += [
            (
                n,
                n % 4,
                rng.choice(folders),
                batch_id,
                random_timestamp(),
                rng.choice(contents),
            )
            for n in range(15, 50)
        ]
    messages += [
        *messages[:3],
        messages[0],
        (99, 1, "Sent", 14, at(0), part("not read")),
    ]
    bodies = [None, "", *BODIES, *BODIES, "word1 word2 the"]
    terms = [
        None,
        "",
        "spark",
        "Spark",
        "SPARK",
        " spark",
        "ac0",
        "bBn",
        "word59",
        "für",
        "a😀b",
    ]
    terms += [
        "the spark",
        "spark the the",
        "aan ac0",
        "the missing",
        "ok",
        "Only",
        "ΟΔΟΣ",
    ]
    lookups = [
        (n, rng.choice([None, 1, 1, 2, 6, 404]), random_timestamp(), term)
        for n, term in enumerate(terms * 4)
    ]
    vectors = VALID_VECTORS * 2 + [vector for vector, _ in INVALID_VECTORS]
    files = [(False, raw) for raw in TEXT_FILE_CONTENTS] + [
        (True, raw) for raw in FRAMED_FILE_CONTENTS
    ]
    pairs = [
        pair for a in vectors[4:] for b in VALID_VECTORS for pair in ((a, b), (b, a))
    ]
    return {
        "corpus_docs": documents,
        "mail_messages": messages,
        "mail_bodies": [
            (n, 1 + n % 2 * 403, random_timestamp(), body)
            for n, body in enumerate(bodies)
        ],
        "documents": list(enumerate(bodies)),
        "corpus_files": [
            (12 - n, 1, framed, raw) for n, (framed, raw) in enumerate(files)
        ],
        "term_lookups": lookups + lookups[:5],
        "term_vectors": [(n, n // 6, vector) for n, vector in enumerate(vectors)],
        "vector_pairs": [(n, a, b) for n, (a, b) in enumerate(pairs)],
        "reader_marks": [
            (doc_id, at(rng.choice([0, 24, 30])), rng.choice([True, False, None]))
            for doc_id in [-999] + [row[0] for row in documents[::2]]
        ],
        "mail_accounts": [
            (1, "one@mail.example", None, 20),
            (2, "two@mail.example", "Büro", 0),
            (3, "three@mail.example", FOLDER, 2**31 - 1),
            (4, "four@mail.example", None, 1),
            (8, "idle@mail.example", None, None),
        ],
        "fetch_runs": [
            (-3, at(-9), at(0)),
            (1, at(0), at(24)),
            (2, at(0), at(23)),
            (5, at(0), None),
            (4, at(0), at(24)),
            (12, at(0), at(49)),
        ],
    }
