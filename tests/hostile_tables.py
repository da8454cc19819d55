"""Small random tables with many ties, blank values and near-identical strings.

All values are synthetic test data.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lotledger.rules.lineage import FIELD_REWRITES
from tests.helpers import utc_timestamp

INPUT_TABLES = (
    "error_log",
    "brewery_log",
    "supplier_feed",
    "product_feed",
    "landing_files",
    "product_master",
    "registry_pages",
    "supplier_report",
    "stats_history",
    "template_spec",
)
NUM_ROWS = 400
TEXTS = [
    None,
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "Oui",
    "é",
    "e\u0301",
    "\uffee",
    "😀",
    "x\ny",
]
KEYS = ["", " ", "0", "00", "a1", "A1", "0a1"]
KEYS += [f"{number:0{width}d}" for number in range(1, 40) for width in (1, 3)]
IDS = [None, "", "TR_a", *(f"TR_{number}" for number in range(60))]
SUPPLIERS = [
    None,
    "",
    "007",
    "008",
    "A/B",
    "a-b",
    "A\\B",
    "ab c",
    "ÀB",
    "àb",
    "b",
    "工場",
    "工",
]
NUMBERS = [
    None,
    None,
    None,
    "",
    "-",
    "0",
    *(f"{p}{n}" for p in ("BL-0", "bl") for n in range(40)),
]
RELATIONSHIPS = [
    "trace->trace",
    *(
        f"trace{space}->{name}"
        for space in ("", " ")
        for name in ("PRODUCTION", *FIELD_REWRITES)
    ),
    *(
        f"{name}->trace"
        for name in ("PAIRING", "RÉC", "A-B-C", "a_b", "a_B", *FIELD_REWRITES)
    ),
]
FIELDS = [
    "lotNumber",
    "C.lotNumber ",
    "itemCode",
    "lot_Number",
    "éNumber",
    "aCode bNumber",
]
FIELDS += sorted({rule.find for rules in FIELD_REWRITES.values() for rule in rules})


def random_error_message(rng: random.Random) -> str | None:
    def random_relationship() -> str:
        fields = (f"{name}:{rng.choice(TEXTS) or ''}" for name in rng.sample(FIELDS, 3))
        return f"{rng.choice(RELATIONSHIPS)} ({', '.join(fields)})"

    referenced_ids = ", ".join(map(str, rng.sample(IDS, rng.choice([0, 1, 1, 2]))))
    missing = "Missing relationship " + ", ".join(
        random_relationship() for _ in range(rng.randrange(4))
    )
    duplicates = [
        f"Duplicate with {referenced_ids}",
        f"Duplicate value of field Missing in {referenced_ids}",
    ]
    return rng.choice(
        [
            None,
            "",
            f"Bad {referenced_ids}",
            f" {missing}",
            missing,
            missing,
            *duplicates,
        ]
    )


def random_page_body(rng: random.Random) -> str | None:
    data = [
        {"ReferenceProduit": key}
        for key in rng.choices([None, 7, " 007", "zz", *KEYS], k=3)
    ]
    page = json.dumps({"numberOfElements": rng.choice([None, 3, 6, "3"]), "data": data})
    return rng.choice([page, page, page, page[:-1], "{}", None])
