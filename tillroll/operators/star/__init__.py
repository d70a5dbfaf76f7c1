"""The star schema: six dimensions, the item-level fact table and its reporting views."""
