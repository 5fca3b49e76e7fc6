"""Analytics jobs that query the IT estate across the loaded reports."""
