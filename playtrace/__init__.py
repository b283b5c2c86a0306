"""playtrace: game-telemetry acquisition and social-session models on Spark.

The library turns raw play-event feeds, a social feed and ad-campaign labels into
five stored models (play-session properties, social instances, social creators,
social interactions and social metrics) plus reports built on them.  Every model
is a DataFrame -> DataFrame transformation; reading and writing live in
``playtrace.sources``, runnable jobs in ``playtrace.plans``.
"""

__all__ = ["schemas"]
