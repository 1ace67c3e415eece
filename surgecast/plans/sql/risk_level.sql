-- An expression: the risk level of `casos_pred`.
CASE WHEN casos_pred >= 400 THEN 'CRISE'
     WHEN casos_pred >= 150 THEN 'ALERTA'
     WHEN casos_pred >= 50 THEN 'ATENÇÃO'
     WHEN casos_pred < 50 THEN 'ESTÁVEL' END
