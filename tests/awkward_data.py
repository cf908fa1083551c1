"""Small edge-case input tables with many nulls, ties, duplicates, hot keys and unusual strings.

All data here is synthetic, including the deliberately malformed lines.
"""

import hashlib
import json
import random
from datetime import datetime, timedelta
from itertools import cycle, islice

from starmill.settings import CATEGORIES
from tests.support import make_raw_review, make_review_line

PRODUCT_IDS = (
    ["hot"] * 14
    + [None, "", "p1", "P1", "P1 ", "é", "～", "😀"]
    + [f"Q{n}" for n in range(20)]
)
USER_IDS = ["busy"] * 10 + ["", "u1", "U1", "U1 "] + [f"V{n}" for n in range(20)]
TEXTS = [
    None,
    "",
    "  ",
    "ReDeEmed",
    "upSTREAM\ndownLOAD",
    "é",
    "😀" * 10_000,
    "x" * 10_001 + "stream",
]
RATINGS = [None, -1.0, 0.5, 1.0, 2.0, 2.5, 3.0, 3.7, 4.0, 5.0, 5.0, 6.0]
VOTES = [None, -1, 1, 2, 3] + [0] * 20
IMAGES = [
    "[]",
    "null",
    '"text"',
    '{"small_image_url": "not in an array"}',
    '[{"small_image_url": "a\\/b", "attachment_type": null}, 7, null, ["x"], {"other": 1}]',
    '[{"large_image_url": "l"}, {"large_image_url": "l"}]',
]

# Includes the exact cutoff, the instant before it, and a time in the daylight saving gap.
LOAD_TIMES = [
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 11),
    datetime(2024, 5, 31, 23, 59, 59, 999999),
    datetime(2024, 6, 1),
    datetime(2024, 6, 28, 23, 0, 0, 1),
]

# Event times for the second feed, in epoch milliseconds: null, late, equal to the first feed's latest, and after it.
LATER_TIMESTAMPS_MS = [
    None,
    1700000000000,
    1717200000000,
    1719792000000,
    1721000000000,
    1721000000999,
]

FILE_NAMES = ["Gift_Cards.jsonl.gz"] * 3 + [
    "meta_Digital_meta_Music.jsonl.gz",
    "META_x.jsonl",
    "",
    ".gz",
    "meta_.jsonl.gz",
    "..hidden",
    "../in/a folder/007.json.gz",
    "Bücher=50%.jsonl.gz",
    "Подарочные_карты_и_сертификаты.jsonl.gz",
    "礼品卡" * 20 + ".jsonl.gz",
    "n" * 241 + ".jsonl.gz",
]

MALFORMED_LINES = [
    "",
    '{"user_id": "cut',
    '[{"user_id": "a"}]',
    '{"user_id": "a"} and more',
    '{"user_id": null, "rating": "five"}',
    '{"User_Id": "a", "nested": {"user_id": "a"}}',
    '{"user_id": "a", "rating": "5"}',
    '{"user_id": "a", "helpful_vote": 2147483648}',
    '{"user_id": "a", "timestamp": 1.5}',
    '{"user_id": "a", "verified_purchase": 1}',
]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    tables = {
        "raw_reviews": _generate_raw_reviews(rng) + _generate_vote_spikes(),
        **_generate_file_tables(rng),
        **_generate_run_tables(rng),
    }
    return tables | _generate_later_file_tables(rng, tables)


def _generate_raw_reviews(rng):
    rows = {}
    for index in range(400):
        user_id = rng.choice(USER_IDS)
        category = rng.choice(CATEGORIES)
        loaded_at = rng.choice(LOAD_TIMES)
        if category == "subscription_boxes":
            loaded_at = min(loaded_at, datetime(2024, 6, 28, 23))
        ingestion_lag = timedelta(
            hours=rng.choice([-1, 0, 0, 23, 49, 1_000, 9_000, 470_000])
        )
        review_id = f"{user_id}-{index}" if (category, user_id) in rows else user_id
        rows[category, review_id] = make_raw_review(
            review_id,
            user_id=user_id,
            category=category,
            asin=rng.choice(PRODUCT_IDS) if rng.random() < 0.9 else f"rare{index % 25}",
            parent_asin=rng.choice([None] * 60 + ["F1", "F2", "Q1", "P1", ""]),
            reviewer_name=rng.choice([None, None, "Ann", "ann", ""]),
            review_text=rng.choice(TEXTS),
            summary=rng.choice([None, "", "redeem"]),
            overall_rating=3.7 if user_id == "V1" else rng.choice(RATINGS),
            unix_review_time=rng.choice([None, 1000, 1_700_000_000, 2**63 - 1]),
            review_time=(
                (loaded_at - ingestion_lag).replace(microsecond=0)
                if rng.random() < 0.93
                else None
            ),
            helpful_vote=(
                rng.choice(VOTES)
                if rng.random() < 0.97
                else rng.choice([500, 2**31 - 1])
            ),
            verified_purchase=rng.choice([None, True, False]),
            images=rng.choice(IMAGES),
            _loaded_at=loaded_at,
        )
    return list(rows.values())


def _generate_vote_spikes():
    """Generate vote spikes that grow with each load, for three products with small, huge and constant baselines."""
    baseline_votes = {
        "small": [0, 1, None],
        "huge": [2_000_000_000, 2_000_000_001],
        "constant": [7],
    }
    rows = []
    for product_id, baseline in baseline_votes.items():
        for load_index, loaded_at in enumerate(LOAD_TIMES):
            spikes = [baseline[0] + (-9) ** load_index] * 2 if load_index else []
            rows += [
                make_raw_review(
                    f"{product_id}-{load_index}-{index}",
                    asin=product_id,
                    helpful_vote=votes,
                    _loaded_at=loaded_at,
                )
                for index, votes in enumerate([*islice(cycle(baseline), 11), *spikes])
            ]
    return rows


def _generate_valid_line(rng):
    field_choices = {
        "asin": [None, "hot", "new", 17],
        "text": [None, "", 'quote " and \\ and\nbreak', "😀 ", {"not": ["text"]}],
        "title": [None, "t", True],
        "rating": [None, 5, 2.5, -1],
        "timestamp": [None, 1000, -1999, 1719792000999],
        "helpful_vote": [None, 0, -2, 2**31 - 1],
        "verified_purchase": [None, True, False],
        "images": [
            None,
            [],
            "one",
            [{"small_image_url": "s", "attachment_type": "IMAGE"}],
        ],
        "Rating": ["ignored"],
        "a.b/c": [None, {"user_id": None}],
    }
    record = {
        key: rng.choice(values)
        for key, values in field_choices.items()
        if rng.random() < 0.7
    }
    record["user_id"] = rng.choice(["busy", "", 12, *(f"N{n}" for n in range(6))])
    return json.dumps(record, ensure_ascii=rng.random() < 0.5) + rng.choice(["", " "])


def _generate_file_tables(rng):
    contents = [
        [_generate_valid_line(rng) for _ in range(size)]
        for size in (0, 1, 8, 20, 20, 90)
    ]
    contents += [contents[3][5:] + contents[4][:9], contents[2] + MALFORMED_LINES]
    downloads = []
    lines = [(999, 1, _generate_valid_line(rng)), (999, 2, MALFORMED_LINES[1])]
    ledger = {}
    for download_id in range(40):
        name, content = FILE_NAMES[download_id % len(FILE_NAMES)], rng.choice(contents)
        fetched_at = datetime(2024, 6, 30, rng.randrange(5))
        downloads.append(
            (
                download_id,
                name,
                f"https://files.example/{rng.randrange(2)}/{name}",
                fetched_at,
            )
        )
        lines += [
            (download_id, line_no, text)
            for line_no, text in enumerate(content, start=1)
        ]
        file_hash = hashlib.md5(
            "".join(text + "\n" for text in content).encode()
        ).hexdigest()
        for recorded_hash in rng.sample(
            [file_hash, f"{download_id:032x}"], rng.randrange(3)
        ):
            path = rng.choice(
                [None, "/moved", f"/data/reviews/{recorded_hash[:8]}_{name}"]
            )
            recorded_at = datetime(2024, 6, 30, rng.randrange(5))
            ledger[name, recorded_hash] = (
                name,
                recorded_hash,
                path,
                recorded_at,
                rng.random() < 0.25,
                None,
            )
    rng.shuffle(lines)
    return {
        "file_downloads": downloads,
        "review_lines": lines,
        "file_ledger": list(ledger.values()),
    }


def _generate_later_file_tables(rng, tables):
    """Generate a second feed of unchanged, extended and new files that reuses the first feed's IDs and timestamps."""
    downloads, lines = [], []
    for download_id, (original_id, name, url, fetched_at) in enumerate(
        rng.sample(tables["file_downloads"], 24)
    ):
        content = [
            text
            for source_id, _, text in sorted(tables["review_lines"])
            if source_id == original_id
        ]
        for index in range(rng.choice([0, 0, 6])):
            product_id = rng.choice([*PRODUCT_IDS, "new", "newer"])
            timestamp_ms = rng.choice(LATER_TIMESTAMPS_MS)
            line = make_review_line(
                f"L{download_id % 9}-{index}",
                asin=product_id,
                timestamp=timestamp_ms,
                helpful_vote=3.0,
            )
            content.append(
                line[:-1] + rng.choice(["}", ', "rating": 1, "helpful_vote": 1e1}'])
            )
        downloads.append((download_id, name, url, fetched_at))
        lines += [
            (download_id, line_no, text)
            for line_no, text in enumerate(content, start=1)
        ]
    return {"later_downloads": downloads, "later_review_lines": lines}


def _generate_run_tables(rng):
    statuses = [
        None,
        "success",
        "error",
        "error",
        "skipped",
        "pass",
        "fail",
        "fail",
        "warn",
        "FAIL",
    ]
    runs = [
        (
            f"r{n}",
            rng.choice(LOAD_TIMES),
            rng.choice(["dev", "prod"]),
            rng.choice([None, "s"]),
            '{"q": "\'"}',
        )
        for n in range(30)
    ]
    results = [
        (
            f"r{rng.choice([3, rng.randrange(2, 33), rng.randrange(2, 33)])}",
            rng.choice(["a", "A"]),
            rng.choice(["model", "test", "Model", "snapshot"]),
            rng.choice(statuses),
        )
        for _ in range(400)
    ]
    run_log = [
        (
            f"r{n}",
            rng.choice([None, *LOAD_TIMES]),
            None,
            "old",
            "error",
            n,
            None,
            1,
            n % 3,
            n % 2,
            None,
        )
        for n in range(25, 36)
    ]
    return {"job_runs": runs, "node_results": results, "run_log": run_log}
