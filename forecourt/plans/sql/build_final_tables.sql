SELECT * FROM final
