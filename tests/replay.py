"""A DuckDB replay of the daily runs: the same SQL statements, run date by date,
with table state held in DuckDB tables.  Used as a brute-force check of the
Spark incremental jobs."""

from __future__ import annotations

import datetime as dt

import duckdb

from playtrace.operators.statements import STANDARD_FEEDS, statement


class Replay:
    def __init__(self, con: duckdb.DuckDBPyConnection):
        self.con = con
        con.execute("CREATE OR REPLACE TEMP TABLE all_conformed AS " + statement("conformed_events").format(**STANDARD_FEEDS))
        con.execute("CREATE OR REPLACE TEMP TABLE all_social AS SELECT * FROM social_feed")

    def q(self, sql: str):
        return self.con.execute(sql)

    def _run(self, name: str, target: str) -> None:
        self.q(f"CREATE OR REPLACE TEMP TABLE {target} AS {statement(name)}")

    # input slices ------------------------------------------------------------------
    def conformed(self, where: str) -> None:
        self.q(f"CREATE OR REPLACE TEMP VIEW conformed_events AS SELECT * FROM all_conformed WHERE {where}")

    def social(self, where: str) -> None:
        self.q(f"CREATE OR REPLACE TEMP VIEW social_feed_slice AS SELECT * FROM all_social WHERE {where}")

    # full builds -------------------------------------------------------------------
    def build_properties(self, where: str = "TRUE") -> None:
        self.conformed(where)
        self._run("play_session_properties", "props_t")

    def build_instances(self, where: str = "TRUE") -> None:
        self.social(where)
        self.q("CREATE OR REPLACE TEMP TABLE inst_t AS " + statement("social_session_instances").replace(
            "FROM social_feed", "FROM social_feed_slice"))

    def _acq(self) -> None:
        self.q("CREATE OR REPLACE TEMP VIEW play_session_properties AS SELECT * FROM props_t")
        self._run("user_acquisition_dates", "acq_t")
        self.q("CREATE OR REPLACE TEMP VIEW user_acquisition_dates AS SELECT * FROM acq_t")

    def build_creators(self, inst_where: str = "TRUE") -> None:
        self._acq()
        self.q(f"CREATE OR REPLACE TEMP VIEW social_session_instances AS SELECT * FROM inst_t WHERE {inst_where}")
        self._run("social_session_creators", "creators_t")

    def build_interactions(self, inst_where: str = "TRUE") -> None:
        self.q(f"CREATE OR REPLACE TEMP VIEW social_session_instances AS SELECT * FROM inst_t WHERE {inst_where}")
        self.q("CREATE OR REPLACE TEMP VIEW social_session_creators AS SELECT * FROM creators_t")
        self._run("social_session_interactions", "inter_t")

    def build_metrics(self, where: str = "TRUE") -> None:
        self.q(f"CREATE OR REPLACE TEMP VIEW social_session_interactions AS SELECT * FROM inter_t WHERE {where}")
        self._run("social_session_metrics", "metrics_t")

    def build_all(self, before: dt.date) -> None:
        b = f"date < DATE '{before}'"
        self.build_properties(b)
        self.build_instances(b)
        self.build_creators()
        self.build_interactions()
        self.build_metrics()

    # daily steps -------------------------------------------------------------------
    @staticmethod
    def days(d: dt.date) -> str:
        return f"(DATE '{d - dt.timedelta(days=1)}', DATE '{d}')"

    def refresh_properties(self, d: dt.date) -> None:
        self.conformed(f"date IN {self.days(d)} AND id NOT IN (SELECT id FROM props_t)")
        self.q(f"INSERT INTO props_t {statement('play_session_properties')}")

    def upsert_properties(self, d: dt.date) -> None:
        self.conformed(f"date <= DATE '{d}' AND EXISTS (SELECT 1 FROM all_conformed AS r "
                       f"WHERE r.date IN {self.days(d)} "
                       f"AND r.play_session_id IS NOT DISTINCT FROM all_conformed.play_session_id)")
        self.q(f"CREATE OR REPLACE TEMP TABLE new_props AS {statement('play_session_properties')}")
        self.q("DELETE FROM props_t WHERE id IN (SELECT id FROM new_props)")
        self.q("INSERT INTO props_t SELECT * FROM new_props")

    def refresh_instances(self, d: dt.date) -> None:
        self.social(f"date IN {self.days(d)}")
        self.q("CREATE OR REPLACE TEMP TABLE new_inst AS " + statement("social_session_instances").replace(
            "FROM social_feed", "FROM social_feed_slice"))
        self.q(f"DELETE FROM inst_t WHERE date IN {self.days(d)}")
        self.q(f"INSERT INTO inst_t SELECT * FROM new_inst WHERE date IN {self.days(d)}")
        self.q(f"INSERT INTO inst_t SELECT DISTINCT * FROM new_inst WHERE date NOT IN {self.days(d)} "
               "EXCEPT SELECT * FROM inst_t")

    def refresh_creators(self, d: dt.date, exclude_by: str = "user") -> None:
        self._acq()
        key = "md5(coalesce(user_id, '') || '-' || coalesce(game, '') || '-' || coalesce(social_session_id, ''))"
        if exclude_by == "user":
            cond = f"{key} NOT IN (SELECT id FROM creators_t)"
        else:
            cond = "(game, social_session_id) NOT IN (SELECT (game, social_session_id) FROM creators_t)"
        self.q(f"CREATE OR REPLACE TEMP VIEW social_session_instances AS SELECT * FROM inst_t "
               f"WHERE date = DATE '{d}' AND {cond}")
        self.q(f"INSERT INTO creators_t {statement('social_session_creators')}")

    def refresh_interactions(self, d: dt.date) -> None:
        self.build_interactions_into(f"date IN {self.days(d)}")
        self.q(f"DELETE FROM inter_t WHERE date_interaction IN {self.days(d)}")
        self.q("INSERT INTO inter_t SELECT * FROM new_inter")

    def build_interactions_into(self, inst_where: str) -> None:
        self.q(f"CREATE OR REPLACE TEMP VIEW social_session_instances AS SELECT * FROM inst_t WHERE {inst_where}")
        self.q("CREATE OR REPLACE TEMP VIEW social_session_creators AS SELECT * FROM creators_t")
        self.q(f"CREATE OR REPLACE TEMP TABLE new_inter AS {statement('social_session_interactions')}")

    def refresh_metrics(self, d: dt.date) -> None:
        self.q(f"CREATE OR REPLACE TEMP VIEW social_session_interactions AS SELECT * FROM inter_t "
               f"WHERE date_interaction IN {self.days(d)}")
        self.q(f"CREATE OR REPLACE TEMP TABLE new_metrics AS {statement('social_session_metrics')}")
        self.q(f"DELETE FROM metrics_t WHERE date_interaction IN {self.days(d)}")
        self.q("INSERT INTO metrics_t SELECT * FROM new_metrics")

    def daily(self, d: dt.date, creators_by: str = "user") -> None:
        self.refresh_properties(d)
        self.refresh_instances(d)
        self.refresh_creators(d, creators_by)
        self.refresh_interactions(d)
        self.refresh_metrics(d)

    def table(self, name: str):
        return self.q(f"SELECT * FROM {name}").df()
