"""The learned models: what they score, and how much of it is passed on."""

import numpy as np

from tesserae.plans.learn import recommend
from tesserae.plans.learn.outcome import match_outcome_model


def test_best_unplayed_songs_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(recommend, "USER_BLOCK", 3)
    monkeypatch.setattr(recommend, "SONG_BLOCK", 4)
    users, songs = np.arange(1, 8), np.arange(11)
    random = np.random.default_rng(3)
    user_factors, song_factors = (random.integers(-3, 4, (len(x), 2)) for x in (users, songs))
    # Listener 1 has played all songs but one, and thus all of the best ones.
    played = {(1, i) for i in range(10)} | {(int(u), int(u + i) % 11) for u in users[1:] for i in range(0, 6, 2)}
    factors = [spark.createDataFrame([(int(i), [float(v) for v in f]) for i, f in zip(x, rows)], "id int, features array<float>")
               for x, rows in ((users, user_factors), (songs, song_factors))]
    found = recommend.best_unplayed(*factors, spark.createDataFrame(sorted(played), "user_id int, item int"), 3)
    expected = set()
    for u, f in zip(users, user_factors):
        ranked = sorted((-int(f @ g), int(i)) for i, g in zip(songs, song_factors) if (u, i) not in played)
        expected |= {(int(u), i, -s, rank) for rank, (s, i) in enumerate(ranked[:3], 1)}
    assert {(r.user_id, r.item, r.score, r.rank) for r in found.collect()} == expected


def test_match_features_are_stored_once(spark, data_dir):
    found = match_outcome_model(spark, str(data_dir / "sf0.001"))
    assert found.inputFiles() and all("/match_features/" in file for file in found.inputFiles())
