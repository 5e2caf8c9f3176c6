"""Declared schemas of the tables the framework reads.

Inputs are always read with these schemas, never inferred: partition keys are
text (``'03'`` must stay ``'03'``) and timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw daily and monthly sources of the customer view and the sales feed.
ORDERS = (
    "pedido_id string, cliente_id string, valor_total double, qtd_itens int, "
    "criado_em timestamp_ntz, anomesdia string"
)
BILLING = "cliente_id string, status_pagamento string, score_fraude double, anomes string"
SHIPMENTS = (
    "entrega_id string, pedido_id string, transportadora string, status_entrega string, "
    "data string"
)
CLICKS = (
    "evento_id string, cliente_id string, pagina_acessada string, tempo_sessao int, "
    "event_ts timestamp_ntz, year string, month string, day string"
)
RAW_SALES = (
    "id_transacao bigint, id_cliente string, valor_venda decimal(12,2), "
    "categoria_produto string, status string, anomesdia string"
)

# Control data: job specs, catalog listing, run manifests, results and logs.
JOB_SPECS = (
    "job_id bigint, job_name string, owner string, target_table string, key_style string, "
    "lag int, reprocess boolean, lookback int, cutoff_day int, start_key string, "
    "end_key string, as_of date, placement string, transform_sql string, "
    "sources array<struct<source_table: string, key_names: array<string>, lag: int>>"
)
PARTITION_LISTING = (
    "table_name string, partition_spec string, key_types array<string>, "
    "registered_at timestamp_ntz"
)
RUN_MANIFESTS = (
    "execution_id string, job_id bigint, product string, "
    "environment struct<region: string, start_at: timestamp_ntz, end_at: timestamp_ntz>, "
    "parameters map<string, string>, "
    "artifacts struct<target_table: string, execution_report_uri: string, "
    "execution_log_uri: string, original_ddl: string>, "
    "metrics struct<partitions_processed: int, success_count: int, failed_count: int, "
    "total_duration_sec: double>, "
    "lineage struct<sql_applied: string, upstream_sources: array<struct<database: string, "
    "table: string, partition_type: string, partition_name: string, "
    "partition_value: map<string, string>, defasagem: int>>>"
)
RUN_PARTITION_RESULTS = (
    "execution_id string, job_id bigint, partition string, mode string, status string, "
    "elapsed_sec double, query_id string, error_step string, error_message string"
)
RUN_LOGS = (
    "log_file string, timestamp timestamp_ntz, level string, logger string, "
    "message string, module string"
)

SCHEMAS: dict[str, str] = {
    "tb_pedidos": ORDERS,
    "tb_faturamento_cliente": BILLING,
    "tb_logistica": SHIPMENTS,
    "tb_clickstream": CLICKS,
    "tb_vendas_raw": RAW_SALES,
    "job_specs": JOB_SPECS,
    "load_jobs": JOB_SPECS,
    "partition_listing": PARTITION_LISTING,
    "run_manifests": RUN_MANIFESTS,
    "run_partition_results": RUN_PARTITION_RESULTS,
    "run_logs": RUN_LOGS,
}

def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])
