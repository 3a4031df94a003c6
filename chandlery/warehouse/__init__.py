"""The SQL warehouse: an order-line star schema loaded from the ERP exports, and its reports."""
