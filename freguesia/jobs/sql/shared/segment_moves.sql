WITH history AS $rfv_monthly_history
SELECT this.id_pessoa, this.ref_date, before.cluster_rfv AS origin, this.cluster_rfv AS target
FROM history this
LEFT JOIN history before ON before.id_pessoa = this.id_pessoa AND before.ref_date = this.ref_date - INTERVAL 1 MONTH
