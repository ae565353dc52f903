"""The gold layer: marts, dashboard feeds and warehouse publishing."""
