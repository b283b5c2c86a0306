"""Column expressions shared by the models: keys, experiment labels, first values,
UTC dates and duplicate-free distinct counting."""

from playtrace.functions.keys import surrogate_key
from playtrace.functions.experiments import experiment_name, experiment_group
from playtrace.functions.firsts import (first_value, first_non_null, first_time_of, event_flag,
                                        lower_max)
from playtrace.functions.dates import utc_date
from playtrace.functions.counting import distinct_counts

__all__ = ["surrogate_key", "experiment_name", "experiment_group", "first_value", "first_non_null",
           "first_time_of", "event_flag", "lower_max", "utc_date", "distinct_counts"]
