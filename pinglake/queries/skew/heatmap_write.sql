SELECT * FROM {{intersection_heatmap}}
