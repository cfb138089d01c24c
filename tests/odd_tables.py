"""Small input tables covering edge cases. All values are synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone

from tallygrove.plans.warehouse.respondents import FEATURES
from tallygrove.sources.schemas import DOUBLE, FACTORS, ITEMS, SCHEMAS, TRAITS

START = datetime(2025, 3, 30, 22, tzinfo=timezone.utc)
NOTES = [
    "none",
    "Online",
    " both ",
    "",
    'said "no", then\r\nyes',
    "back\\slash\\",
    "対面, ほか",
    "a\rb\n",
    "#1",
    "😀",
]
MALFORMED_ANSWERS = [
    None,
    "",
    " 4",
    "2 ",
    "0",
    "9",
    "2.5",
    "+3",
    "1e0",
    ".5",
    "3.",
    "NaN",
    "4,5",
    "3d",
    "３",
    "1e999",
    "2\n",
]
SCORES = [1.0, 1.015, 2.5, 2.675, 3.2, 3.4, 3.455, 4.25, 5.0, 0.0, 9.0]
RATINGS = [1.0, 2.4, 2.5, 2.6, 4.0, 5.5, 7.0, 0.0, 9.0]
AGES = [17, 18, 24, 25, 34, 59, 60, 75, 100, 120]

CHOICES = {
    "marriage_survey": {
        "rate_marriage": [1, 2, 3, 4, 5, 2.5, 0, 9],
        "age": [*AGES, 17.5, 29.5, 59.9],
        "yrs_married": [-1, 0.5, 6, 23],
        "children": [0, -0.0, 0.5, 2, -1],
        "religious": [0, 1, 2.5, 4],
        "educ": [9, 12, 12.5, 16, 17, 99],
        "occupation": [1, 3, 6, 9],
        "occupation_husb": [0, 2, 6],
        "affairs": [0, 0, 0, 0.1, 1e-300, 27.9428, -1],
    },
    "social_survey": {
        "survey_year": [1991, 1992, 1995, 1996, 2001, 2022],
        "age": AGES,
        "sex": [1, 2, 1, 2, 9],
        "educ": [0, 12, 13, 16, 17, 99],
        "relig": [1, 2, 3, 4, 5, 98],
        "attend": [0, 4, 8, 9],
        "marital": [1, 1, 2, 3, 4, 5, 9],
        "hapmar": [1, 2, 3, 1.5, 8],
        "xmarsex": [1, 4, 9],
        "evstray": [1, 2, 2, 2, 1.5, 3],
        "partners": [0, 1, 99],
    },
    "couples_survey": {
        "age": AGES,
        "gender": [0, 1, 9],
        **dict.fromkeys(
            [
                "relationship_satisfaction",
                "love",
                "attachment_anxiety",
                "attachment_avoidance",
            ],
            RATINGS,
        ),
        "desire": [4.8],
        "relationship_length_months": [0, 7, 48, 999],
        "had_infidelity": [0, 0, 1, 2],
        "infidelity_type": NOTES,
    },
    "trait_survey": {
        "age": AGES,
        "gender": [0, 1, 9],
        **dict.fromkeys([*TRAITS, "relationship_dishonesty"], SCORES),
        "had_relationship_dishonesty": [0, 0, 1],
        "in_relationship": [1, 1, 1, 0, 2],
        "relationship_length_months": [-13, -1, 0, 11, 12, 360],
        "study_id": [7] * 20 + [2**40 + offset for offset in range(30)],
    },
    "factor_scores": {
        "age": [*AGES, 100.5, 1987],
        "gender": [0, 1, 2, 3],
        **dict.fromkeys(FACTORS, SCORES),
    },
    "questionnaire_items": {
        "age": ["18", " 34 ", "100", "1987", "old", ""],
        "gender": ["1", "2", "3", " 1", "", "x"],
        **dict.fromkeys(ITEMS, ["1", "2", "3", "4", "5"] * 60 + MALFORMED_ANSWERS),
    },
    "court_stats": {
        "stat_year": [2019, 2020],
        "gender": ["male", "female"],
        "age_group": [
            "20-29",
            "30-39",
            "60+",
            "-10--1",
            "all",
            "All",
            "50–59",
            "20-29 ",
        ],
        "motive": ["不貞行為", "その他"],
        "motive_en": ["infidelity", "infidelity", "infidelity", "Infidelity", "other"],
        "filing_rate": [0.10137, 0.14511, 0.21003],
        "stat_source": ["架空白書", ""],
    },
    "vital_stats": {
        "stat_year": [2019, 2020],
        "category": ["marriage_duration", "age_group"],
        "group_name": ["0-4年", "30年以上", "20-24"],
        "group_en": ["0-4_years", "20-24"],
        "divorce_rate": [0.0085, 0.000355],
        "stat_source": ["架空調べ"],
    },
    "score_requests": {
        "user_id": [7, 7, 7, 7, -1, 11, 12, 13, 2**40],
        "age": [-4, *AGES],
        "education": ["high_school", "college", "graduate", "College", " college", ""],
        "occupation": [0, 1, 4, 7, 8],
        "religiousness": [1, 2, 5, 6],
        "has_children": [True, False],
        **dict.fromkeys([*TRAITS, "satisfaction_rating"], SCORES),
        "years_in_relationship": [-0.25, -0.0, 0, 3, 40, 120],
        "love_rating": RATINGS,
        "desire_rating": RATINGS,
    },
}


def make_random_row(rng, table):
    """Generate a row by sampling each column's choices, with occasional nulls or NaNs."""

    def sample_value(name, choices):
        if rng.random() > (0.005 if name in ITEMS else 0.07):
            return rng.choice(choices)
        return (
            rng.choice([None, math.nan])
            if SCHEMAS[table][name].dataType == DOUBLE
            else None
        )

    return {
        name: sample_value(name, choices) for name, choices in CHOICES[table].items()
    }


def make_delivery(rng, table, count=120):
    """Generate unordered rows with some duplicate answers and line numbers clustered across the 64-bit range."""
    answers = [make_random_row(rng, table) for _ in range(count - 6)] + [{}]
    answers += answers[:5]
    cluster_starts = [-(2**63), -70_000, -10, 2**16 - 10, 2**33, 2**40 - 10, 2**63 - 30]
    line_numbers = rng.sample(
        [start + offset for start in cluster_starts for offset in range(30)], count
    )
    return [
        {"line_no": line_no, **row}
        for line_no, row in zip(line_numbers, answers, strict=True)
    ]


def requests(rng, count=150):
    """Generate requests with tied, null and half-hour-aligned times, a hot user key and a heavily duplicated row."""
    rows = []
    for request_id in rng.sample(range(2**33, 2**33 + 10 * count), count):
        sent_at = START + timedelta(
            minutes=30 * rng.randrange(60), microseconds=rng.choice([0, 0, 0, 1])
        )
        times = {
            "requested_at": sent_at if rng.random() > 0.1 else None,
            "received_at": sent_at + timedelta(minutes=7),
        }
        rows.append(
            {
                "request_id": request_id,
                **times,
                **make_random_row(rng, "score_requests"),
            }
        )
    valid = dict.fromkeys(CHOICES["score_requests"], 3) | {
        "age": 30,
        "education": "college",
        "has_children": False,
    }
    rows[:3] = [row | valid for row in rows[:3]]
    rows.append({"request_id": 1, "received_at": START})
    rows += rows[:10] + rows[5:6] * (count // 2)
    rng.shuffle(rows)
    return rows


def make_random_tree(rng, tree_no, max_depth, features, thresholds):
    """Generate shuffled decision tree nodes. Paths may repeat features or have unsatisfiable split conditions."""
    node_numbers = iter(
        [0, *rng.sample(range(1, 2 ** (max_depth + 2)), 2 ** (max_depth + 1))]
    )
    nodes = []

    def build_subtree(remaining_depth):
        node = {"tree_no": tree_no, "node_no": next(node_numbers)}
        nodes.append(node)
        if remaining_depth == 0 or (remaining_depth < max_depth and rng.random() < 0.2):
            weights = {
                "weight_neg": rng.uniform(0.1, 9),
                "weight_pos": rng.choice([0, 1, 2]) * rng.uniform(0.1, 9),
            }
            node |= {
                "feature_no": -1,
                "threshold": 0.0,
                "left_no": -1,
                "right_no": -1,
                **weights,
            }
        else:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            node |= {
                "feature_no": rng.choice(features),
                "threshold": rng.choice(thresholds),
            }
            node |= {"left_no": left["node_no"], "right_no": right["node_no"]}
            node |= {
                name: left[name] + right[name] for name in ("weight_neg", "weight_pos")
            }
        return node

    build_subtree(max_depth)
    rng.shuffle(nodes)
    return nodes


def make_stored_model(rng):
    """Generate a forest with one single-leaf tree. Splits use only eight features, so the others tie at zero."""
    split_features = [0, 1, 4, 5, 10, 11, 12, 13]
    depths = [0, 1, 3, 4, 5, 6]
    trees = [
        make_random_tree(rng, 3 * i, depth, split_features, [0.0, 2.5, 3.4, 16.0])
        for i, depth in enumerate(depths)
    ]
    features = [
        {
            "feature": name,
            "feature_no": no,
            "fill_value": 1 + no / 4,
            "display_label": f"項目{no}" if no % 3 else None,
        }
        for no, name in enumerate(FEATURES)
    ]
    rng.shuffle(features)
    return {
        "model_features": features,
        "forest_nodes": [node for tree in trees for node in tree],
    }


def make_candidate_model(rng):
    """Generate a candidate forest with its own feature order and fill values."""
    features, nodes = make_stored_model(rng).values()
    features = [
        row | {"feature_no": i, "fill_value": 4 - i / 8}
        for i, row in enumerate(features)
    ]
    return {"candidate_features": features, "candidate_nodes": nodes}


def make_edited_star(rng, count=90):
    """Generate facts with null, orphaned and skewed foreign keys, and missing, empty or inconsistent dimension rows."""
    overrides = {
        "age_group": ["18-24", "25-29", "60+", " 60+"],
        "education_level": ["college", "graduate", "College"],
    }

    def sample_row(schema):
        choices = {
            "double": [*AGES, *SCORES, 0.5, 12, 16, math.nan],
            "boolean": [True, False],
            "string": NOTES,
        }
        fields = [field for field in schema if not field.name.endswith("_key")]
        return {
            f.name: rng.choice(
                [None, *overrides.get(f.name, choices[f.dataType.typeName()])]
            )
            for f in fields
        }

    keys = range(2**33, 2**33 + count)
    dimensions = SCHEMAS["star_dimensions"].fields[1:]
    fact_rows = [
        {"infidelity_key": key, **sample_row(SCHEMAS["star_fact"])}
        | {
            f"{field.name}_key": rng.choice(
                [key, key, key, keys[0], keys[1], -key, None]
            )
            for field in dimensions
        }
        for key in keys
    ]
    dimension_rows = [
        {
            "dimension_key": key,
            **{
                f.name: rng.choice([None, {}, *[sample_row(f.dataType)] * 6])
                for f in dimensions
            },
        }
        for key in keys
    ]
    return {"star_fact": fact_rows, "star_dimensions": dimension_rows}


def make_edge_case_tables(seed=1):
    rng = random.Random(seed)
    tables = {
        table: make_delivery(rng, table)
        for table in CHOICES
        if table != "score_requests"
    }
    return {
        **tables,
        "score_requests": requests(rng),
        **make_stored_model(rng),
        **make_candidate_model(rng),
        **make_edited_star(rng),
    }
