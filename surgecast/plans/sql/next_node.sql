-- An expression: where the features `x` lead from `node`, both counted from 1. A leaf stays put.
CASE WHEN split_feature[node] < 0 THEN node
     WHEN x[split_feature[node] + 1] < threshold[node] THEN yes_child[node] + 1
     ELSE no_child[node] + 1 END
