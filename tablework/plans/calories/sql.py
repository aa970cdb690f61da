"""DuckDB reference SQL for the calorie queries. Expects views named after the source tables."""

from tablework.plans.calories.dataset import FEATURES
from tablework.plans.gym.sql import PREPARED_MEMBERS

_TRAIN_WINDOW = "FILTER (member_id % 5 <> 0) OVER ()"
_STANDARDISED = ", ".join(
    f"({feature} - avg({feature}) {_TRAIN_WINDOW}) / coalesce(nullif(stddev_pop({feature}) {_TRAIN_WINDOW}, 0), 1) AS {feature}"
    for feature in FEATURES
)

SCALED_FEATURES = f"""
    SELECT member_id, if(member_id % 5 = 0, 'test', 'train') AS split, calories_burned, {_STANDARDISED}
    FROM ({PREPARED_MEMBERS})"""
