"""Fault episodes: maximal runs of a sensor's consecutive requests that are not predicted healthy.

A window partitioned by sensor would sort a high-volume sensor's entire history in one task. Instead,
this uses gaps-and-islands: one distributed sort indexes all requests, and another indexes the faulty
ones. The difference between the two indexes is constant within a run, so it serves as the run ID.
"""

from pyspark.sql import DataFrame

from rotorlens.functions.expressions import parse_exprs
from rotorlens.functions.labels import argmax_class
from rotorlens.operators.joins import skew_aware_join, merge_join
from rotorlens.operators.ordering import with_row_index
from rotorlens.vocabulary import CLASSES, HEALTHY_CLASS


def fault_episodes(predictions: DataFrame) -> DataFrame:
    """Return one row per `sensor_id` and `episode_no`.

    Each row has the start, end and cleared times, request count, most frequent fault and mean confidence.
    """
    sort_cols = ["sensor_id", "measured_at", "request_id"]
    requests = with_row_index(
        predictions.select(*sort_cols, "prediction", "confidence"), sort_cols, "place"
    )
    vote_cols = {f"votes_{name}": name for name in CLASSES}
    fault_runs = (
        with_row_index(
            requests.where(requests.prediction != HEALTHY_CLASS),
            ["place"],
            "place_among_faults",
        )
        .groupBy(*parse_exprs("sensor_id", "place - place_among_faults AS run"))
        .agg(
            *parse_exprs(
                "max(place) + 1 AS place",
                "min(measured_at) AS first_at",
                "max(measured_at) AS last_at",
                "count(*) AS n",
                "avg(confidence) AS mean_confidence",
                *(
                    f"count_if(prediction = '{name}') AS {column}"
                    for column, name in vote_cols.items()
                ),
            )
        )
    )
    next_requests = requests.selectExpr(
        "sensor_id", "place", "measured_at AS cleared_at"
    )
    episodes = with_row_index(
        merge_join(fault_runs, next_requests, ["sensor_id", "place"], "left"),
        ["place"],
        "turn",
    )
    sensor_offsets = episodes.groupBy("sensor_id").agg(
        *parse_exprs("min(turn) AS first_turn")
    )
    return skew_aware_join(episodes, sensor_offsets, ["sensor_id"]).selectExpr(
        "sensor_id",
        "turn - first_turn + 1 AS episode_no",
        *("first_at", "last_at", "cleared_at", "n"),
        f"{argmax_class(list(vote_cols))} AS fault",
        "mean_confidence",
    )
