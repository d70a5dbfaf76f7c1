"""The eight KPIs of the store productivity programme.

Each has a ``kpi_value``, a ``target_status``, and a ``data_alert`` that is set when the value
suggests a data quality issue. "Previous period" always means the adjacent calendar period, not
the previous row.
"""
