"""Models: checked against brute force and held-out accuracy."""

import collections

import numpy as np

from landfall.operators.learn import category_from_commodity_text, weather_clusters
from landfall.sources.fire import fire_records
from landfall.sources.trade import trade_records
from tests.conftest import landing


def test_clusters_assign_each_reading_to_its_nearest_centre(spark):
    rng = np.random.default_rng(3)
    # Made-up readings around three weather regimes, plus a NaN reading.
    centres = [(5.0, 1.0), (20.0, 6.0), (32.0, 2.0)]
    lines = [f"0,0,aug,0,0,0,0,0,{t + rng.normal(0, 0.5):.2f},0,{w + rng.normal(0, 0.3):.2f}"
             for t, w in centres for _ in range(40)]
    lines.append("0,0,aug,0,0,0,0,0,NaN,0,1")
    got = weather_clusters(fire_records(landing(spark, lines)), k=3).collect()
    assert len(got) == len(lines)
    assigned = [r for r in got if r["cluster"] is not None]
    assert len(assigned) == len(lines) - 1
    temps = np.array([r["temp"] for r in assigned])
    winds = np.array([r["wind"] for r in assigned])
    scale = np.array([temps.std(ddof=1), winds.std(ddof=1)])
    centre_of = {r["cluster"]: (r["center_temp"], r["center_wind"]) for r in assigned}
    for r in assigned:
        point = np.array([r["temp"], r["wind"]]) / scale
        dist = {c: np.sum((point - np.array(v) / scale) ** 2) for c, v in centre_of.items()}
        assert min(dist, key=dist.get) == r["cluster"]
    sizes = collections.Counter(r["cluster"] for r in assigned)
    assert sorted(sizes.values()) == [40, 40, 40]


def test_category_classifier_beats_the_majority_class(spark):
    rng = np.random.default_rng(5)
    # Made-up commodity texts: each category has its own vocabulary.
    vocab = {"01_animals": ["horses", "sheep", "goats", "live"],
             "09_coffee": ["coffee", "tea", "roasted", "beans"],
             "73_steel": ["pipes", "tubes", "steel", "welded"]}
    lines = []
    for i in range(600):
        category = list(vocab)[i % 3] if i % 5 else "01_animals"
        words = rng.choice(vocab[category], size=2, replace=False)
        lines.append(f"P;2016;{i:06d};{words[0].title()}, {words[1]};Export;1;;u;;{category}")
    predictions = category_from_commodity_text(trade_records(landing(spark, lines)), seed=1).collect()
    assert len(predictions) == 600
    learned = {r["commodity"] for r in predictions if not r["held_out"]}
    predictions = [r for r in predictions if r["held_out"]]
    assert len(predictions) > 60
    assert not learned & {r["commodity"] for r in predictions}
    accuracy = np.mean([r["predicted_category"] == r["category"] for r in predictions])
    majority = max(collections.Counter(r["category"] for r in predictions).values()) / len(predictions)
    assert accuracy > 0.95 > majority
