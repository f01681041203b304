WITH fact_orders AS {{flatten_order_documents}} FROM {{mart_cohort_retention}}
