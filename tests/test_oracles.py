"""Each job against the SQL statement beside it, over the landing tables."""

import pytest

from landfall.plans import counts, fasta, incremental, ingest, landed, reports, text, trade, weather
from tests.compare import duckdb_over, same_rows

CASES = [
    (trade.trade_count_for_country, trade.TRADE_COUNT_FOR_COUNTRY_SQL),
    (trade.trade_count_by_country, trade.TRADE_COUNT_BY_COUNTRY_SQL),
    (trade.trade_count_by_year, trade.TRADE_COUNT_BY_YEAR_SQL),
    (trade.trade_count_by_flow_year, trade.TRADE_COUNT_BY_FLOW_YEAR_SQL),
    (trade.trade_flow_year_key_value_lines, trade.TRADE_FLOW_YEAR_KEY_VALUE_LINES_SQL),
    (trade.trade_quantity_by_flow, trade.TRADE_QUANTITY_BY_FLOW_SQL),
    (trade.trade_quantity_by_flow_year, trade.TRADE_QUANTITY_BY_FLOW_YEAR_SQL),
    (trade.trade_avg_value_by_year, trade.TRADE_AVG_VALUE_BY_YEAR_SQL),
    (trade.trade_avg_value_by_unit_category_year, trade.TRADE_AVG_VALUE_BY_UNIT_CATEGORY_YEAR_SQL),
    (trade.trade_avg_value_by_country_flow_unit_category_year,
     trade.TRADE_AVG_VALUE_BY_COUNTRY_FLOW_UNIT_CATEGORY_YEAR_SQL),
    (trade.trade_max_value_by_unit_year, trade.TRADE_MAX_VALUE_BY_UNIT_YEAR_SQL),
    (trade.trade_max_value_record_by_unit_year, trade.TRADE_MAX_VALUE_RECORD_BY_UNIT_YEAR_SQL),
    (trade.trade_value_rollup_by_year_flow, trade.TRADE_VALUE_ROLLUP_BY_YEAR_FLOW_SQL),
    (trade.trade_country_share_by_year, trade.TRADE_COUNTRY_SHARE_BY_YEAR_SQL),
    (trade.trade_summary_by_country_year, trade.TRADE_SUMMARY_BY_COUNTRY_YEAR_SQL),
    (trade.trade_flow_balance_by_country_year, trade.TRADE_FLOW_BALANCE_BY_COUNTRY_YEAR_SQL),
    (trade.trade_category_entropy_by_country, trade.TRADE_CATEGORY_ENTROPY_BY_COUNTRY_SQL),
    (trade.trade_distinct_commodities_by_country, trade.TRADE_DISTINCT_COMMODITIES_BY_COUNTRY_SQL),
    (trade.trade_top_commodities_by_country_year, trade.TRADE_TOP_COMMODITIES_BY_COUNTRY_YEAR_SQL),
    (trade.trade_value_change_by_country_year, trade.TRADE_VALUE_CHANGE_BY_COUNTRY_YEAR_SQL),
    (trade.trade_unit_value_by_commodity_year, trade.TRADE_UNIT_VALUE_BY_COMMODITY_YEAR_SQL),
    (trade.trade_latest_revision, trade.TRADE_LATEST_REVISION_SQL),
    (trade.trade_distinct_records, trade.TRADE_DISTINCT_RECORDS_SQL),
    (trade.trade_line_audit, trade.TRADE_LINE_AUDIT_SQL),
    (trade.trade_record_history, trade.TRADE_RECORD_HISTORY_SQL),
    (trade.trade_comparative_advantage, trade.TRADE_COMPARATIVE_ADVANTAGE_SQL),
    (trade.trade_revision_triangle, trade.TRADE_REVISION_TRIANGLE_SQL),
    (trade.trade_price_index, trade.TRADE_PRICE_INDEX_SQL),
    (trade.trade_economic_complexity, trade.TRADE_ECONOMIC_COMPLEXITY_SQL),
    (reports.trade_reports_by_country_flow, reports.TRADE_REPORTS_BY_COUNTRY_FLOW_SQL),
    (incremental.run_trade_load, incremental.RUN_TRADE_LOAD_SQL),
    (incremental.run_trade_withdrawal, incremental.RUN_TRADE_WITHDRAWAL_SQL),
    (text.text_keywords_by_source, text.TEXT_KEYWORDS_BY_SOURCE_SQL),
    (ingest.trade_ingest, ingest.TRADE_INGEST_SQL),
    (weather.read_fire_records, weather.READ_FIRE_RECORDS_SQL),
    (weather.fire_max_by_month, weather.FIRE_MAX_BY_MONTH_SQL),
    (weather.fire_max_by_cell_month, weather.FIRE_MAX_BY_CELL_MONTH_SQL),
    (weather.fire_stats_by_month, weather.FIRE_STATS_BY_MONTH_SQL),
    (weather.fire_wind_temp_correlation_by_month, weather.FIRE_WIND_TEMP_CORRELATION_BY_MONTH_SQL),
    (weather.fire_temp_outliers_by_month, weather.FIRE_TEMP_OUTLIERS_BY_MONTH_SQL),
    (weather.fire_danger_by_cell_month, weather.FIRE_DANGER_BY_CELL_MONTH_SQL),
    (landed.landed_file_resends, landed.LANDED_FILE_RESENDS_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.word_count_drop_empty, text.WORD_COUNT_DROP_EMPTY_SQL),
    (text.word_count_by_source, text.WORD_COUNT_BY_SOURCE_SQL),
    (text.word_frequency_entropy, text.WORD_FREQUENCY_ENTROPY_SQL),
    (text.text_character_counts, text.TEXT_CHARACTER_COUNTS_SQL),
    (text.text_symbol_entropy, text.TEXT_SYMBOL_ENTROPY_SQL),
    (fasta.read_fasta_sequence_lines, fasta.READ_FASTA_SEQUENCE_LINES_SQL),
    (fasta.symbol_counts, fasta.SYMBOL_COUNTS_SQL),
    (fasta.symbol_counts_drop_empty, fasta.SYMBOL_COUNTS_DROP_EMPTY_SQL),
    (fasta.fasta_entropy, fasta.FASTA_ENTROPY_SQL),
    (fasta.fasta_entropy_total, fasta.FASTA_ENTROPY_TOTAL_SQL),
    (fasta.fasta_entropy_per_file, fasta.FASTA_ENTROPY_PER_FILE_SQL),
    (fasta.fasta_record_lengths, fasta.FASTA_RECORD_LENGTHS_SQL),
    (fasta.fasta_gc_content_per_record, fasta.FASTA_GC_CONTENT_PER_RECORD_SQL),
    (fasta.fasta_symbol_counts_per_record, fasta.FASTA_SYMBOL_COUNTS_PER_RECORD_SQL),
    (fasta.fasta_entropy_per_record, fasta.FASTA_ENTROPY_PER_RECORD_SQL),
    (fasta.fasta_kmer_counts, fasta.FASTA_KMER_COUNTS_SQL),
    (fasta.fasta_assembly_stats, fasta.FASTA_ASSEMBLY_STATS_SQL),
    (fasta.fasta_ingest, fasta.FASTA_INGEST_SQL),
    (fasta.key_value_roundtrip, fasta.KEY_VALUE_ROUNDTRIP_SQL),
    (counts.read_count_lines, counts.READ_COUNT_LINES_SQL),
    (counts.symbol_entropy, counts.SYMBOL_ENTROPY_SQL),
    (counts.merge_count_files, counts.MERGE_COUNT_FILES_SQL),
    (counts.count_file_check, counts.COUNT_FILE_CHECK_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    folder, con = tables
    problem = same_rows(job(spark, folder), con, sql)
    assert problem is None, problem
