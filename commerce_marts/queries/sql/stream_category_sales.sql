WITH fact_order_items AS {{explode_order_items}} FROM {{mart_category_sales_monthly}}
