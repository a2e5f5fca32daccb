"""Streaming session jobs that handle out-of-order and arbitrarily late clicks. Invalid rows are ignored.

Keying state by session would put an entire crawler session in a single task and a single state entry. These jobs
instead store state in tables with a finer-grained key, and each batch reads back only the dates it affects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktrail.contract import (
    CATEGORY_COLUMN,
    NO_CATEGORY,
    ORDER,
    SESSION_COLUMNS,
    SHOP_CONTRACT,
    Contract,
)
from clicktrail.functions.sessions import HAS_SESSION_SQL, SESSION_KEY_SQL
from clicktrail.operators.blocks import SessionBlocks
from clicktrail.operators.bloom import BloomFilter
from clicktrail.operators.features import (
    CURRENT,
    HISTORY_PREDICTORS,
    LABEL,
    with_history_features,
)
from clicktrail.operators.sequences import (
    BITMAP_WORD_SCHEMA,
    merge_words,
    build_order_bitmaps,
    summarize_order_bitmaps,
)
from clicktrail.operators.transitions import compute_transition_shares
from clicktrail.session import run_concurrently
from clicktrail.sources.dated_log import collect_session_dates
from clicktrail.sources.session_table import SESSION_SCHEMA, SessionSet
from clicktrail.sources.storage import Location, materialize
from clicktrail.streaming.base import StreamJob, latest_by

_CLICK_KEY = (*SESSION_COLUMNS, ORDER)


class _ValidClicksJob(StreamJob):
    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(self.contract.is_valid())


class SessionProgress(_ValidClicksJob):
    """Tracks each session's depth and the click order up to which its sequence has no gaps."""

    def __init__(self, output: Location, contract: Contract = SHOP_CONTRACT):
        super().__init__(output, contract)
        schema = (
            f"{SESSION_SCHEMA}, depth bigint, last_order bigint, verified_order bigint"
        )
        self.words = self.dated_log(
            "words", f"{SESSION_SCHEMA}, {BITMAP_WORD_SCHEMA}", merge_words
        )
        self.progress = self.dated_log("sessions", schema, latest_by(SESSION_COLUMNS))

    def write_batch(
        self, batch_df: DataFrame, batch_dir: Location, batch_id: int
    ) -> None:
        new_bitmaps = materialize(build_order_bitmaps(batch_df))
        affected_sessions = SessionSet.of(new_bitmaps)
        all_bitmaps = new_bitmaps.unionByName(
            affected_sessions.rows_in(
                self.words.changes(affected_sessions.dates).drop("version"), ["word"]
            )
        )
        progress_df = summarize_order_bitmaps(merge_words(all_bitmaps)).selectExpr(
            *SESSION_COLUMNS, "distinct_orders AS depth", "last_order", "verified_order"
        )
        run_concurrently(
            batch_dir.spark,
            lambda: self.words.append(new_bitmaps, batch_dir, affected_sessions.dates),
            lambda: self.progress.append(
                progress_df, batch_dir, affected_sessions.dates
            ),
        )

    def sessions(self) -> DataFrame:
        return self.progress.read().selectExpr(
            f"{SESSION_KEY_SQL} AS session_key",
            "depth",
            "last_order",
            "verified_order",
            "verified_order = last_order AS complete",
        )


class TransitionCounts(_ValidClicksJob):
    """Maintains the category transition matrix for consecutive clicks, regardless of arrival order.

    For every 32 click orders in a session, each category has a bitmap word marking the orders at which it occurred,
    plus a 33rd bit for the following order. A transition is a set bit in one word adjacent to a set bit in another,
    so each batch only adds the count delta for the words it updates.
    """

    _MATRIX_SCHEMA = (
        "from_code bigint, to_code bigint, pairs bigint, probability_pct double"
    )

    def __init__(self, output: Location, contract: Contract = SHOP_CONTRACT):
        super().__init__(output, contract)
        schema = f"{SESSION_SCHEMA}, word bigint, {', '.join(f'bits_{code} bigint' for code in contract.classes)}"
        self.words = self.dated_log("words", schema, self._merge)

    def _merge(self, bitmaps: DataFrame) -> DataFrame:
        return bitmaps.groupBy(*SESSION_COLUMNS, "word").agg(
            *(
                expr(f"bit_or(bits_{code}) AS bits_{code}")
                for code in self.contract.classes
            )
        )

    def write_batch(
        self, batch_df: DataFrame, batch_dir: Location, batch_id: int
    ) -> None:
        classes = self.contract.classes
        exploded_df = batch_df.selectExpr(
            *SESSION_COLUMNS,
            ORDER,
            CATEGORY_COLUMN,
            f"explode(sequence(({ORDER} - 1) DIV 32, {ORDER} DIV 32)) AS word",
        )
        bit_exprs = (
            f"if({CATEGORY_COLUMN} = {code}, shiftleft(1L, int({ORDER} - word * 32)), 0L) AS bits_{code}"
            for code in classes
        )
        new_bitmaps = materialize(
            self._merge(exploded_df.selectExpr(*SESSION_COLUMNS, "word", *bit_exprs))
        )
        dates = collect_session_dates(new_bitmaps)
        run_concurrently(
            batch_dir.spark,
            lambda: self.words.append(new_bitmaps, batch_dir, dates),
            lambda: (batch_dir / "matrix").write_table(
                self._matrix_after(new_bitmaps, dates)
            ),
        )

    def _matrix_after(self, new_bitmaps: DataFrame, dates: Sequence[str]) -> DataFrame:
        classes = self.contract.classes
        stored_bitmaps = (
            self.words.changes(dates)
            .drop("version")
            .join(new_bitmaps, [*SESSION_COLUMNS, "word"], "left_semi")
        )
        all_bitmaps = stored_bitmaps.selectExpr("*", "true AS counted").unionByName(
            new_bitmaps.selectExpr("*", "false AS counted")
        )
        before_after_df = all_bitmaps.groupBy(*SESSION_COLUMNS, "word").agg(
            *(
                expr(f"bit_or(if(counted, bits_{code}, 0L)) AS before_{code}")
                for code in classes
            ),
            *(expr(f"bit_or(bits_{code}) AS after_{code}") for code in classes),
        )

        def count_pairs_sql(prefix: str, from_code: int, to_code: int) -> str:
            return (
                f"bit_count({prefix}_{from_code} & shiftright({prefix}_{to_code}, 1))"
            )

        deltas_sql = ", ".join(
            f"struct({from_code}L AS {CURRENT}, {to_code}L AS {LABEL}, "
            f"sum({count_pairs_sql('after', from_code, to_code)} - {count_pairs_sql('before', from_code, to_code)}) AS moves)"
            for from_code in classes
            for to_code in classes
        )
        deltas_df = before_after_df.selectExpr(
            f"array({deltas_sql}) AS gains"
        ).selectExpr("inline(gains)")
        matrix_df = compute_transition_shares(
            deltas_df.union(self._stored().drop("probability_pct")), self.contract
        )
        return matrix_df.withColumnRenamed("moves", "pairs")

    def _stored(self) -> DataFrame:
        return self.batches.read_latest("matrix", self._MATRIX_SCHEMA)

    def matrix(self) -> DataFrame:
        """Return the transition count and row percentage for each category pair, all zero before the first batch."""
        counts_df = self._stored().drop("probability_pct").toDF(CURRENT, LABEL, "moves")
        return compute_transition_shares(counts_df, self.contract).withColumnRenamed(
            "moves", "pairs"
        )


class SessionFeatures(_ValidClicksJob):
    """Writes each click's history features as soon as all earlier clicks in its session have arrived.

    Rows with the same click_order are deduplicated by keeping the lowest line_id. If that row arrives after a
    duplicate has been used, the feature rows from that click onward are rewritten and supersede the old versions.
    Each row stores its running counts, so a session resumes from the last row before its first new click instead of
    being recomputed from the start. Sessions not seen in an earlier batch skip the joins entirely.
    """

    def __init__(self, output: Location, contract: Contract = SHOP_CONTRACT):
        super().__init__(output, contract)
        click_schema = f"{SESSION_SCHEMA}, {ORDER} bigint, line_id bigint, {CATEGORY_COLUMN} bigint"
        feature_schema = ", ".join(
            f"{name} bigint" for name in (ORDER, *HISTORY_PREDICTORS)
        )
        self.clicks = self.dated_log("clicks", click_schema, self._lowest_line)
        self.rows = self.dated_log(
            "features",
            f"{SESSION_SCHEMA}, {feature_schema}, seen array<bigint>",
            latest_by(_CLICK_KEY),
        )

    @staticmethod
    def _lowest_line(clicks: DataFrame, *extra_columns: str) -> DataFrame:
        agg_exprs = (
            expr(f"min_by({name}, line_id) AS {name}")
            for name in ("line_id", CATEGORY_COLUMN, *extra_columns)
        )
        return clicks.groupBy(*_CLICK_KEY).agg(*agg_exprs)

    def write_batch(
        self, batch_df: DataFrame, batch_dir: Location, batch_id: int
    ) -> None:
        spark = batch_dir.spark
        new_clicks = materialize(
            batch_df.select(*_CLICK_KEY, "line_id", CATEGORY_COLUMN)
        )
        dates, batch_filter = run_concurrently(
            spark,
            lambda: collect_session_dates(new_clicks),
            lambda: BloomFilter.of_sessions(new_clicks),
        )
        stored_clicks = materialize(
            batch_filter.passing(self.clicks.changes(dates).drop("version"))
        )
        stored_filter = BloomFilter.of_sessions(stored_clicks)
        new_session_dfs, resumed_session_dfs = run_concurrently(
            spark,
            lambda: self._begin(self._lowest_line(stored_filter.failing(new_clicks))),
            lambda: self._resume(
                self._lowest_line(stored_filter.passing(new_clicks)), stored_clicks
            ),
        )
        clicks, features_df = (
            new_df.unionByName(resumed_df)
            for new_df, resumed_df in zip(new_session_dfs, resumed_session_dfs)
        )
        run_concurrently(
            spark,
            lambda: self.clicks.append(clicks, batch_dir, dates),
            lambda: self.rows.append(features_df, batch_dir, dates),
        )

    def _begin(self, new_clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the clicks to store and the feature rows ready to write, for sessions with no stored clicks."""
        # Valid clicks never have null session keys, but the explicit filter lets Spark reuse one shuffle across the window's branches.
        features_df = materialize(
            with_history_features(
                SessionBlocks.of(new_clicks.where(HAS_SESSION_SQL), reach=1),
                self.contract,
            )
        )
        ready_df = features_df.where(f"clicks_so_far = {ORDER}")
        return features_df.select(*new_clicks.columns), ready_df.select(
            *_CLICK_KEY, *HISTORY_PREDICTORS, "seen"
        )

    def _resume(
        self, new_clicks: DataFrame, stored_clicks: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the clicks to store and the feature rows ready to write, for sessions that may be in `stored_clicks`."""
        is_duplicate_sql = " AND ".join(
            [
                "old.line_id <= new.line_id",
                *(f"old.{name} = new.{name}" for name in _CLICK_KEY),
            ]
        )
        accepted_clicks = materialize(
            new_clicks.alias("new").join(
                stored_clicks.alias("old"), expr(is_duplicate_sql), "left_anti"
            )
        )
        affected_sessions = SessionSet.listed_in(
            accepted_clicks.groupBy(*SESSION_COLUMNS).agg(
                expr(f"min({ORDER}) AS first_new")
            )
        )
        return accepted_clicks, self._continue(
            affected_sessions, stored_clicks.union(accepted_clicks)
        )

    def _continue(self, affected_sessions: SessionSet, clicks: DataFrame) -> DataFrame:
        """Return new and updated feature rows, treating the clicks after a session's last unchanged row as a short session."""
        unchanged_df = affected_sessions.rows_in(
            self.rows.changes(affected_sessions.dates)
        ).where(f"{ORDER} < first_new")
        initial_state_exprs = (
            "0L",
            f"{NO_CATEGORY}L",
            f"array_repeat(0L, {len(self.contract.classes)})",
            "0L",
        )
        initial_state_df = affected_sessions.sessions.selectExpr(
            *SESSION_COLUMNS, *initial_state_exprs
        )
        candidates_df = unchanged_df.select(
            *_CLICK_KEY, CURRENT, "seen", "version"
        ).union(initial_state_df)
        latest_state_sql = f"max_by(struct({ORDER} AS done, {CURRENT} AS {CATEGORY_COLUMN}, seen), struct({ORDER}, version)) AS last"
        resume_points = materialize(
            candidates_df.groupBy(*SESSION_COLUMNS)
            .agg(expr(latest_state_sql))
            .select(*SESSION_COLUMNS, "last.*")
        )

        resumed_sessions = replace(
            affected_sessions, sessions=resume_points.select(*SESSION_COLUMNS, "done")
        )
        pending_clicks = self._lowest_line(
            resumed_sessions.rows_in(clicks).where(f"{ORDER} > done"), "done"
        )
        renumbered_df = pending_clicks.selectExpr(
            *SESSION_COLUMNS,
            "done",
            CATEGORY_COLUMN,
            "array()",
            f"try_add({ORDER} - done, 1) AS {ORDER}",
        )
        session_tails = resume_points.selectExpr("*", f"1L AS {ORDER}").union(
            renumbered_df.where(f"{ORDER} IS NOT NULL")
        )
        features_df = with_history_features(
            SessionBlocks.of(session_tails.where(HAS_SESSION_SQL), reach=1),
            self.contract,
        )
        ready_df = features_df.where(
            f"{ORDER} > 1 AND clicks_so_far - done = {ORDER} - 1"
        )
        return ready_df.selectExpr(
            *SESSION_COLUMNS, f"clicks_so_far AS {ORDER}", *HISTORY_PREDICTORS, "seen"
        )

    def features(self) -> DataFrame:
        """Return the latest feature row for each click. Only sessions written by multiple batches need deduplication."""
        changes_df = self.rows.changes()
        sessions_df = changes_df.groupBy(*SESSION_COLUMNS).agg(
            expr("min(version) < max(version) AS revisited")
        )
        multi_batch_filter = BloomFilter.of_sessions(sessions_df.where("revisited"))
        latest_df = self.rows.merge(multi_batch_filter.passing(changes_df)).unionByName(
            multi_batch_filter.failing(changes_df).drop("version")
        )
        return latest_df.selectExpr(
            f"{SESSION_KEY_SQL} AS session_key", ORDER, *HISTORY_PREDICTORS
        )
