SELECT *
FROM (VALUES ('Clientes VIP', 'Fidelizar, upgrades, benefícios exclusivos'),
             ('Engajados', 'Incentivar frequência e aumentar ticket'),
             ('Em risco', 'Campanhas de reativação direcionadas'),
             ('Adormecidos', 'Ofertas de retorno / cashback'),
             ('Inativos', 'Reaquisição e campanhas de volta')) AS actions (cluster_rfv_total, suggested_action)
